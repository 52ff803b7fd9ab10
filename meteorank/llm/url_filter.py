"""URL filtering: exact rules first, a linear model for every url no rule covers.

The model is a logistic regression on hashed character n-grams of host and path.  Its
training table is the urls that a rule already decides, so it carries the rules' judgement
over to similar hosts and paths.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Verdicts by host and path prefix; the longest rule that fits a url decides it.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
         "com/fr/": "allow", "com/de/": "block"}
#: The model is fitted on this many labelled urls at most, chosen by hash.
TRAINING_URLS = 20_000
FEATURES = 1 << 14
GRAM_LENGTHS = (2, 3, 4)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    parts = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1), F.regexp_extract(
        url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (F.coalesce(F.translate(parts[0], upper, upper.lower()), F.lit("")),
            F.coalesce(parts[1], F.lit("")))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose domain holds the host and whose path begins the url's path."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        inside = (host == domain) | host.endswith("." + domain)
        fits = F.when(inside & path.startswith(slash + rest), rule).otherwise(fits)
    return fits


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams, marked with the part they come from."""
    def cut(mark: str, text: Column, length: int) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        count = F.greatest(F.length(padded) - length + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), count),
                           lambda i: F.concat(F.lit(mark), F.substring(padded, i, length)))
    return F.concat(*[cut(mark, text, n) for n in GRAM_LENGTHS
                      for mark, text in (("h:", host), ("p:", path))])


def train_url_model(labelled: DataFrame) -> PipelineModel | str:
    """Fit on host, path and verdict.  With fewer than two verdicts to learn from, the
    only verdict, or allow, stands for the model."""
    rows = (labelled.select("host", "path", "verdict")
            .orderBy(F.xxhash64("host", "path"), "host", "path").limit(TRAINING_URLS)
            .select(_grams(F.col("host"), F.col("path")).alias("grams"), "verdict",
                    (F.col("verdict") == "block").cast("double").alias("label"))).cache()
    verdicts = [r.verdict for r in rows.select("verdict").distinct().collect()]
    if len(verdicts) < 2:
        return verdicts[0] if verdicts else "allow"
    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(maxIter=30, regParam=0.01)]).fit(rows)
    rows.unpersist()
    return model


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Per row of ``pages``: page_id, host, path, rule (null if none fits) and verdict.

    A null url, or one without ``://``, has an empty host and path and gets the model's
    verdict on those.  Repeated rows are judged alike; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, decision).otherwise(verdict)
    ruled = parts.withColumn("verdict", verdict)
    model = train_url_model(ruled.where("rule IS NOT NULL"))
    if isinstance(model, str):
        return ruled.withColumn("verdict", F.coalesce("verdict", F.lit(model)))
    scored = model.transform(ruled.withColumn("grams", _grams(F.col("host"), F.col("path"))))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule",
                         F.coalesce("verdict", learned).alias("verdict"))
