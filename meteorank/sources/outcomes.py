"""Accepted and rejected rows of one job, written in a single pass.

The rows lie in one folder, partitioned by outcome, so reading either side touches only
its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLEAN = "clean"
QUARANTINE = "quarantine"


def write_outcomes(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to ``path``; those with a ``reason`` are rejected."""
    outcome = F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    rows.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)


def read_outcome(spark: SparkSession, path: str, schema: T.StructType, outcome: str) -> DataFrame:
    """The rows of one outcome, with the columns of ``schema``."""
    stored = T.StructType([*schema, T.StructField("outcome", T.StringType())])
    return (spark.read.schema(stored).parquet(path)
            .where(F.col("outcome") == outcome).drop("outcome"))
