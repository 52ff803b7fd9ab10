"""Whole climate jobs, runnable from the command line.

    python -m meteorank.plans.station_jobs tmax-means   INPUT... OUTPUT
    python -m meteorank.plans.station_jobs min-max      INPUT... OUTPUT [--layout max_min]
    python -m meteorank.plans.station_jobs series       INPUT... OUTPUT
    python -m meteorank.plans.station_jobs anomalies    INPUT... OUTPUT
    python -m meteorank.plans.station_jobs upsert       STORE READINGS
    python -m meteorank.plans.station_jobs daily        READINGS OUTPUT QUARANTINE
    python -m meteorank.plans.station_jobs suspects     READINGS OUTPUT

Inputs are yearly text files or folders of them, read together as one input.
Outputs are new folders; nothing existing is overwritten.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteorank import tables
from meteorank.functions.values import TEMPERATURE_ELEMENTS
from meteorank.operators import climate, daily
from meteorank.operators.readings import parse_reading_lines
from meteorank.session import build_session
from meteorank.sources import outcomes, reports, versioned
from meteorank.sources.text_inputs import scan_reading_files

#: Sorting so many readings takes a task about a hundred megabytes.
READINGS_PER_TASK = 1_000_000


def records_from_files(spark: SparkSession, inputs: str | Sequence[str]) -> DataFrame:
    """Reading records parsed from yearly text files."""
    return parse_reading_lines(scan_reading_files(spark, inputs))


def station_tmax_means_job(spark: SparkSession, inputs: str | Sequence[str],
                           output: str) -> DataFrame:
    """Mean of valid TMAX values per station, written as a Parquet table at ``output``."""
    climate.station_mean_tmax(records_from_files(spark, inputs)).write.parquet(output)
    return spark.read.parquet(output)


def station_min_max_report_job(spark: SparkSession, inputs: str | Sequence[str],
                               output: str, layout: str = reports.MIN_MAX) -> DataFrame:
    """Truncated mean TMIN and TMAX per station, written as a text report at ``output``.

    The means are computed once and written; the returned table is the report's
    source rows.
    """
    means = climate.station_mean_min_max(records_from_files(spark, inputs))
    means = means.persist()
    reports.write_station_report(means, output, layout)
    return means


def station_series_report_job(spark: SparkSession, inputs: str | Sequence[str],
                              output: str) -> DataFrame:
    """Yearly mean series per station, written as one text line per station."""
    series = climate.station_series(records_from_files(spark, inputs)).persist()
    reports.write_series_report(series, output)
    return series


def temperature_anomaly_job(spark: SparkSession, inputs: str | Sequence[str],
                            output: str) -> DataFrame:
    """Yearly distance of temperatures from each station's own mean, written as a table.

    All yearly files are one input, so how lines are split into files doesn't matter.
    """
    means = climate.station_year_means(records_from_files(spark, inputs))
    climate.yearly_anomalies(means).write.parquet(output)
    return spark.read.parquet(output)


def daily_observations_job(readings: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Write one row per station and day to ``output`` and every reading that can't count,
    with its reason, to ``quarantine``."""
    rejected = daily.judged_daily_readings(readings).where("reason is not null")
    rejected.drop("day", "value").write.parquet(quarantine)
    daily.daily_observations(readings).write.parquet(output)
    return readings.sparkSession.read.parquet(output)


def suspect_temperatures_job(readings: DataFrame, output: str,
                             readings_per_task: int = READINGS_PER_TASK) -> DataFrame:
    """Write the daily temperatures that can't be right, with their reasons, and all others
    as two tables under ``output``, and return the first.

    Days without a temperature have nothing to judge, so other readings are left out first.
    The readings are counted, so that a larger table goes to more tasks and not to fuller ones.
    """
    tasks = max(readings.sparkSession.sparkContext.defaultParallelism,
                -(-readings.count() // readings_per_task))
    temperatures = readings.where(F.col("element").isin(*TEMPERATURE_ELEMENTS))
    judged = daily.judged_temperatures(daily.daily_observations(temperatures, tasks), tasks)
    outcomes.write_outcomes(judged, output)
    return outcomes.read_outcome(readings.sparkSession, output, judged.schema, outcomes.QUARANTINE)


def monthly_climate_job(readings: DataFrame, output: str) -> DataFrame:
    """Write the monthly report of every station as a table."""
    daily.monthly_climate(daily.daily_observations(readings)).write.parquet(output)
    return readings.sparkSession.read.parquet(output)


def temperature_quantiles_job(readings: DataFrame, store: str) -> DataFrame:
    """Add the quantile sketches of new yearly files to ``store`` and answer from all of it.

    Earlier files' readings are not read again.  Each file must be added once.
    """
    climate.temperature_sketches(readings).write.mode("append").parquet(store)
    return climate.temperature_quantiles(readings.sparkSession.read.parquet(store))


def station_summary_upsert(store_root: str, readings: DataFrame) -> DataFrame:
    """Add the station-year summaries of ``readings`` into the stored summaries.

    Matching keys add, new keys are inserted, and the result becomes a new version
    of the store; until that version is committed readers keep seeing the old one.
    """
    spark = readings.sparkSession
    keys = ["station_id", "year"]
    stored = versioned.read_current(spark, store_root, tables.YEAR_SUMMARY_SCHEMA)
    fresh = climate.station_year_summaries(readings)
    merged = climate.merge_summaries([stored, fresh], keys)
    version = versioned.commit(merged, store_root)
    return versioned.read_current(spark, store_root, tables.YEAR_SUMMARY_SCHEMA, at_most=version)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="meteorank.plans.station_jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("tmax-means", "min-max", "series", "anomalies"):
        p = sub.add_parser(name)
        p.add_argument("inputs", nargs="+")
        p.add_argument("output")
        if name == "min-max":
            p.add_argument("--layout", default=reports.MIN_MAX,
                           choices=[reports.MIN_MAX, reports.MAX_MIN])
    p = sub.add_parser("upsert")
    p.add_argument("store")
    p.add_argument("readings", help="Parquet readings table with the new rows")
    p = sub.add_parser("daily")
    p.add_argument("readings", help="Parquet readings table")
    p.add_argument("output")
    p.add_argument("quarantine")
    p = sub.add_parser("suspects")
    p.add_argument("readings", help="Parquet readings table")
    p.add_argument("output")
    args = parser.parse_args(argv)
    spark = build_session(f"meteorank-{args.job}")
    if args.job == "tmax-means":
        station_tmax_means_job(spark, args.inputs, args.output)
    elif args.job == "min-max":
        station_min_max_report_job(spark, args.inputs, args.output, args.layout)
    elif args.job == "series":
        station_series_report_job(spark, args.inputs, args.output)
    elif args.job == "anomalies":
        temperature_anomaly_job(spark, args.inputs, args.output)
    elif args.job == "daily":
        daily_observations_job(spark.read.parquet(args.readings), args.output, args.quarantine)
    elif args.job == "suspects":
        suspect_temperatures_job(spark.read.parquet(args.readings), args.output)
    else:
        station_summary_upsert(args.store, spark.read.parquet(args.readings))


if __name__ == "__main__":
    main()
