"""Names and loading of the stored tables the jobs read.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Loading selects only the columns a job asks for, so the scan reads no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS = "readings"
READING_LINES = "reading_lines"
STATION_SUMMARIES = "station_summaries"
PAGE_DUMP = "page_dump"
ADJACENCY = "adjacency"
RANK_SNAPSHOTS = "rank_snapshots"

READING_FIELDS = ["station_id", "obs_date", "element", "value_raw"]

SUMMARY_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("min_sum", T.LongType()),
    T.StructField("min_count", T.LongType()),
    T.StructField("max_sum", T.LongType()),
    T.StructField("max_count", T.LongType()),
])

YEAR_SUMMARY_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("min_sum", T.LongType()),
    T.StructField("min_count", T.LongType()),
    T.StructField("max_sum", T.LongType()),
    T.StructField("max_count", T.LongType()),
])

ADJACENCY_SCHEMA = T.StructType([
    T.StructField("page", T.StringType()),
    T.StructField("links", T.ArrayType(T.StringType())),
])

SERIES_POINT = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("mean_tmin", T.DoubleType()),
    T.StructField("mean_tmax", T.DoubleType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Load one stored table, pruned to ``columns`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df
