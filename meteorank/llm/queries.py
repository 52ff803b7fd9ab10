"""Named jobs over a folder of stored tables, one row per document or page.

Each takes a session and the folder and reports figures by which a run can be checked or
compared with another; the operators behind them return the texts and files themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteorank.llm import (bpe, decontamination, filter_audit, licenses, private_data,
                           quality_rules, repeated_text, shards, similarity, token_files, token_pairs,
                           toxicity, url_filter)
from meteorank.session import new_work_path
from meteorank.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_ID = 2
SHARDS = 40


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents", ["doc_id", "text"])


def token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token ids and report each document's place in the files."""
    path = new_work_path(spark, "token-blocks")
    token_files.write_token_ids(_documents(spark, folder), path, _tokenizer(BYTE_TOKENIZER), END_ID)
    return token_files.read_documents(spark, path)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's personal data by kind and list where it stands."""
    docs = _documents(spark, folder)
    found = private_data.private_data(docs, private_data.train_field(docs))

    def count(kind: str):
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    def places(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    return found.select("row.doc_id", *[count(kind).alias(f"n_{kind}") for kind in private_data.KINDS],
                        F.sha2(places("base"), 256).alias("base_sha256"), places("spans").alias("spans"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, with checksums of the ids and of the decoded text."""
    coded = bpe.coded(_documents(spark, folder), _tokenizer(WORD_TOKENIZER))
    return coded.select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.judge_urls(read_table(spark, folder, "pages", ["page_id", "url"]))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Find license phrases and notices in every document."""
    return licenses.scan_licenses(_documents(spark, folder))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands verbatim in benchmark items, and in which."""
    found = decontamination.benchmark_matches(
        _documents(spark, folder), read_table(spark, folder, "benchmark", ["item_id", "text"]))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share most of their word shingles."""
    return similarity.similar_documents(_documents(spark, folder))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of forty contiguous shards of nearly equal size."""
    plan = shards.shard_plan(_documents(spark, folder), SHARDS)
    return plan.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from labels outside a fixed quarter of the ids."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"]).where(~held_out)
    found = toxicity.scored(docs, toxicity.train(toxicity.labelled_texts(docs, labels)))
    return found.select("row.doc_id", "score",
                        (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted")
                        ).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's quality signals and say whether it survives line cleaning."""
    return quality_rules.judged(_documents(spark, folder)).drop("clean_text")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes from each source, in every order of them."""
    return filter_audit.filter_interactions(
        read_table(spark, folder, "documents", ["doc_id", "source", "text"]),
        read_table(spark, folder, "labels", ["doc_id", "quality", "toxic"]))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How well two tokenizers agree on each document, by how common its token pairs are."""
    index = token_pairs.index_pairs(_documents(spark, folder), _tokenizer(BYTE_TOKENIZER),
                                    _tokenizer(PIECE_TOKENIZER))
    return token_pairs.document_scores(index, token_pairs.pair_table(index))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every passage of thirteen words or more that an earlier document has."""
    left = repeated_text.without_repeats(_documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
