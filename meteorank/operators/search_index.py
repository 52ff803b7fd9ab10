"""A word index of the articles of a page dump, stored so that one word is found quickly.

The index lies in folders by a hash of the word, sorted by word within their files.  A
look-up reads one folder, and there only the row groups whose range holds the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteorank.functions.xhtml import extract_text
from meteorank.operators.pages import acceptable_name, split_lines
from meteorank.session import work_dir

#: Letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
FOLDERS = 64
#: The rows of a word on more pages than this are dealt to several tasks.
COMMON_PAGES = 100_000
SCHEMA = "word string, page string, n_occurrences bigint, n_pages bigint"


def _folder(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def page_words(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(word, page, n_occurrences)`` over the body texts of all accepted pages.

    Words are in lower case.  Identical lines count once; the different lines of a name add
    up.
    """
    pages = split_lines(lines, col).where(F.coalesce(acceptable_name(), F.lit(False)))
    texts = (pages.select("page", F.sha2("html", 256).alias("line_hash"), extract_text("html").alias("text"))
             .where("text IS NOT NULL").dropDuplicates(["page", "line_hash"]))
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"), "page")
    return (words.groupBy(F.lower("word").alias("word"), "page")
            .agg(F.count(F.lit(1)).alias("n_occurrences")))


def index_rows(found: DataFrame, common_pages: int = COMMON_PAGES) -> DataFrame:
    """The rows of :func:`page_words` with ``n_pages``, how many pages have the word, and their
    ``folder``, dealt out and sorted as they are stored.

    All rows of a word move to one task, which counts them there.  Words on more than
    ``common_pages`` pages are counted before, and their rows are dealt out by page.
    """
    # Each has more than ``common_pages`` rows of its own, so they are few at any size.
    common = (found.groupBy("word").agg(F.count(F.lit(1)).alias("n_common"))
              .where(F.col("n_common") > common_pages))
    ranged = (found.join(F.broadcast(common), "word", "left").withColumn("folder", _folder(F.col("word")))
              .withColumn("dealt_by", F.when(F.col("n_common").isNotNull(), F.col("page")))
              .repartitionByRange("folder", "word", "dealt_by"))
    # In the order of the files, so that rows are sorted once.
    together = (Window.partitionBy("folder", "word", "dealt_by").orderBy("page")
                .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (ranged.withColumn("n_pages", F.coalesce("n_common", F.count(F.lit(1)).over(together)))
            .sortWithinPartitions("folder", "word", "dealt_by", "page")
            .select("word", "page", "n_occurrences", "n_pages", "folder"))


def write_index(lines: DataFrame, path: str, col: str = "line") -> None:
    """Write the index of a dump's ``lines`` to ``path``: ``(word, page, n_occurrences,
    n_pages)``, where ``n_pages`` tells how many pages have the word."""
    work_dir(lines.sparkSession)
    # Written first, since it is read for the common words, the ranges and the rows.
    found = page_words(lines, col).checkpoint()
    index_rows(found).write.partitionBy("folder").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{SCHEMA}, folder int").parquet(path).drop("folder")


def pages_with(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The index rows of one word, however its letters are cased."""
    wanted = F.lower(F.lit(word))
    rows = spark.read.schema(f"{SCHEMA}, folder int").parquet(path)
    return rows.where((F.col("folder") == _folder(wanted)) & (F.col("word") == wanted)).drop("folder")
