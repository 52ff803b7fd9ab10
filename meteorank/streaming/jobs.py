"""Structured Streaming jobs over arriving reading files and dump files.

Every job keeps its progress in a streaming checkpoint, so a stopped job resumes
with the next unprocessed file.  Each micro-batch writes its own, already merged rows as
one Parquet folder named after the batch.  A batch replayed after a crash finds its folder
complete and writes nothing, so no row is counted twice.  Reading merges all folders with an
ordinary aggregation.  Late readings simply add into their own, earlier year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meteorank import tables
from meteorank.functions.values import TMAX, float_value
from meteorank.operators import climate, pages as pg
from meteorank.operators.readings import filter_elements, split_temperature_readings
from meteorank.sources import versioned

TMAX_TOTALS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("n", T.LongType()),
])

STATUS_COUNTS = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("n_lines", T.LongType()),
])

ACCEPTED_LINES = T.StructType([
    T.StructField("page", T.StringType()),
    T.StructField("line_hash", T.StringType()),
    T.StructField("links", T.ArrayType(T.StringType())),
])


def _reading_stream(spark: SparkSession, source: str, schema: T.StructType,
                    files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _dump_stream(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(source, lineSep="\n").select(F.col("value").alias("line"))


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def station_tmax_means_stream(spark: SparkSession, source: str, schema: T.StructType,
                              store_root: str, checkpoint: str,
                              files_per_batch: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Keep per-station TMAX totals and counts current as reading files arrive."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        totals = (batch.where(F.col("element") == TMAX)
                  .withColumn("value", float_value("value_raw"))
                  .where(F.col("value").isNotNull())
                  .groupBy("station_id")
                  .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")))
        versioned.commit(totals, store_root, version=batch_id)

    return _start(_reading_stream(spark, source, schema, files_per_batch), upsert, checkpoint,
                  available_now)


def read_station_tmax_means(spark: SparkSession, store_root: str) -> DataFrame:
    return (read_appended(spark, store_root, TMAX_TOTALS).groupBy("station_id")
            .agg((F.sum("total") / F.sum("n")).alias("mean_tmax")))


def station_summaries_stream(spark: SparkSession, source: str, schema: T.StructType,
                             store_root: str, checkpoint: str,
                             files_per_batch: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Upsert each batch's station-year sums and counts into the stored summaries."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        versioned.commit(climate.station_year_summaries(batch), store_root, version=batch_id)

    return _start(_reading_stream(spark, source, schema, files_per_batch), upsert, checkpoint,
                  available_now)


def read_station_year_summaries(spark: SparkSession, store_root: str) -> DataFrame:
    return climate.merge_summaries(read_appended(spark, store_root, tables.YEAR_SUMMARY_SCHEMA),
                                   ["station_id", "year"])


def read_station_series(spark: SparkSession, store_root: str) -> DataFrame:
    """Station series from the streamed station-year summaries."""
    return climate.series_from_year_summaries(read_station_year_summaries(spark, store_root))


def reading_quarantine_stream(spark: SparkSession, source: str, schema: T.StructType,
                              clean_path: str, quarantine_path: str, checkpoint: str,
                              files_per_batch: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Append passing temperature rows to ``clean_path`` and rejected ones, with their
    reason, to ``quarantine_path``.

    Each micro-batch is read once, its temperature rows cached while both outputs are written; each
    output gets one committed folder per batch id, so a replayed batch appends
    nothing twice.  Read the tables back with :func:`read_appended`.
    """
    def split(batch: DataFrame, batch_id: int) -> None:
        batch = filter_elements(batch).persist()
        try:
            clean, rejected = split_temperature_readings(batch)
            versioned.commit(clean, clean_path, version=batch_id)
            versioned.commit(rejected, quarantine_path, version=batch_id)
        finally:
            batch.unpersist()

    return _start(_reading_stream(spark, source, schema, files_per_batch), split, checkpoint,
                  available_now)


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of every complete batch, as the batches wrote them."""
    return versioned.read_all(spark, path, schema)


def page_parse_status_stream(spark: SparkSession, source: str, store_root: str,
                             checkpoint: str, files_per_batch: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Count dump lines per parse status as dump files arrive."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        counts = (pg.parse_status(batch).groupBy("status")
                  .agg(F.count(F.lit(1)).alias("n_lines")))
        versioned.commit(counts, store_root, version=batch_id)

    return _start(_dump_stream(spark, source, files_per_batch), upsert, checkpoint, available_now)


def read_status_counts(spark: SparkSession, store_root: str) -> DataFrame:
    return (read_appended(spark, store_root, STATUS_COUNTS).groupBy("status")
            .agg(F.sum("n_lines").alias("n_lines")))


def build_adjacency_stream(spark: SparkSession, source: str, store_root: str,
                           checkpoint: str, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Grow the stored link graph as dump files arrive: each accepted line's links are
    kept once per ``(page, line hash)``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        versioned.commit(pg.accepted_pages(batch), store_root, version=batch_id)

    return _start(_dump_stream(spark, source, files_per_batch), upsert, checkpoint, available_now)


def read_adjacency(spark: SparkSession, store_root: str) -> DataFrame:
    """The adjacency list as of the latest committed batch."""
    lines = read_appended(spark, store_root, ACCEPTED_LINES)
    return pg.combine_link_lists(lines.dropDuplicates(["page", "line_hash"]))
