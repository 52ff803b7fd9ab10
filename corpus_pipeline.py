"""Turn raw documents into token ids for training.

The stages drop low-quality documents, near copies and documents with benchmark passages,
put markers in the place of personal data, and encode what is left.  Each stage's result
is written and read again, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteorank.llm import bpe, decontamination, private_data, quality_rules, similarity
from meteorank.llm.queries import WORD_TOKENIZER
from meteorank.llm.steps import stored
from meteorank.tables import read_table

#: Documents are near copies when their sets of five-word shingles overlap by 80 percent.
SHINGLE_WORDS, SHINGLE_PERCENT = 5, 80


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of enough good lines, without their bad ones."""
    return quality_rules.cleaned(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similarity.without_near_copies(docs, SHINGLE_WORDS, SHINGLE_PERCENT)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return decontamination.decontaminated(
        docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses and numbers of persons by their kind."""
    return private_data.redacted(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the checksum of what they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    coded = bpe.coded(docs.select("doc_id", "source", "text"), tokenizer, texts=True)
    return coded.select("row.doc_id", "row.source", "n_tokens", "ids", "decoded_sha256")


STAGES = [
    ("quality rules", clean_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", redact_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
