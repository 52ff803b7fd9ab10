"""Record-level operators on weather readings: parsing, filtering, validation and
data-quality checks.

Readings are ``(station_id, obs_date, element, value_raw, ...)`` rows, either read
from the stored ``readings`` table or parsed from raw text lines.  Nothing here
shuffles except the duplicate and quality reports, which group on whole rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteorank.functions.values import (TEMPERATURE_ELEMENTS, float_value, int_value,
                                        year_value)

# Records on one line are separated by runs of white space.
RECORD_SEPARATOR = r"\s+"

BAD_VALUE = "bad_value"
BAD_YEAR = "bad_year"

# A task that counts a million whole readings takes about half a gigabyte.
ROWS_PER_TASK = 1_000_000


def parse_reading_lines(lines: DataFrame, line_col: str = "line",
                        carry: Sequence[str] = ("file_name",)) -> DataFrame:
    """Split raw lines into one row per record with positional fields.

    A line holds zero or more records separated by white space; a record's
    comma-separated parts 1 to 4 are station, date, element and value.  Missing
    parts are null, empty parts stay empty strings and later parts are ignored.
    """
    records = (lines
               .select(*carry, F.explode(F.split(F.col(line_col), RECORD_SEPARATOR)).alias("record"))
               .where(F.length("record") > 0))
    parts = F.split("record", ",", -1)
    return records.select(
        *carry,
        F.get(parts, 0).alias("station_id"),
        F.get(parts, 1).alias("obs_date"),
        F.get(parts, 2).alias("element"),
        F.get(parts, 3).alias("value_raw"),
    )


def filter_elements(readings: DataFrame,
                    elements: Sequence[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Rows whose element code equals one of ``elements`` exactly (case and spaces count)."""
    return readings.where(F.col("element").isin(list(elements)))


def valid_int_readings(readings: DataFrame, value_col: str = "value_raw") -> DataFrame:
    """Rows whose value is a signed 32-bit integer, with that integer as ``value``."""
    return readings.withColumn("value", int_value(value_col)).where(F.col("value").isNotNull())


def valid_float_readings(readings: DataFrame, value_col: str = "value_raw") -> DataFrame:
    """Rows whose value parses as a floating-point number, with it as ``value``."""
    return readings.withColumn("value", float_value(value_col)).where(F.col("value").isNotNull())


def rejection_reason(value_col: str = "value_raw", date_col: str = "obs_date"):
    """Why a temperature reading fails validation, or null when it passes.

    ``bad_value`` when the value is not a 32-bit integer, otherwise ``bad_year`` when
    the date does not start with a year."""
    return (F.when(int_value(value_col).isNull(), F.lit(BAD_VALUE))
            .when(year_value(date_col).isNull(), F.lit(BAD_YEAR)))


def judged_temperature_readings(readings: DataFrame) -> DataFrame:
    """TMIN and TMAX rows with the ``reason`` for which each is rejected, null if it passes."""
    return filter_elements(readings).withColumn("reason", rejection_reason())


def split_temperature_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge TMIN and TMAX rows: return ``(clean, rejected)``.

    Other elements are ignored, not rejected.  ``rejected`` carries the row's fields
    and a ``reason``; ``clean`` holds the passing rows unchanged.
    """
    judged = judged_temperature_readings(readings)
    clean = judged.where(F.col("reason").isNull()).drop("reason")
    rejected = judged.where(F.col("reason").isNotNull())
    return clean, rejected


def row_copies(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Distinct rows (nulls equal to nulls) with their number of ``copies``.

    Nearly all rows are distinct, so counting before they are dealt out would hold a task's
    whole input in memory and save nothing.  Hashing whole rows spreads a large station, and a
    row repeated very often takes the memory of one.  The rows are counted first, so that a
    larger table is dealt to more tasks and not to fuller ones.
    """
    cols = df.columns
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    return df.repartition(tasks, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (nulls equal to nulls) that occur more than
    once, with their number of ``copies``."""
    return row_copies(readings).where(F.col("copies") > 1)


def late_readings(readings: DataFrame) -> DataFrame:
    """Rows observed in an earlier year than the yearly file they arrived in."""
    return (readings
            .withColumn("obs_year", year_value("obs_date"))
            .withColumn("file_year", year_value("source_file"))
            .where(F.col("obs_year") < F.col("file_year")))


def reading_quality_by_file(readings: DataFrame) -> DataFrame:
    """Per source file: rows, temperature rows, valid rows, rejects by reason, late rows
    and repeated rows (rows minus distinct rows).

    Rows are first collapsed to distinct rows with their multiplicity, so the report
    needs one shuffle on whole rows and a second on the small per-file partial counts.
    """
    distinct_rows = row_copies(readings)
    is_temp = F.col("element").isin(list(TEMPERATURE_ELEMENTS))
    reason = rejection_reason()
    obs_year = year_value("obs_date")
    file_year = year_value("source_file")
    n = F.col("copies")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0)))

    return (distinct_rows.groupBy("source_file").agg(
        F.sum(n).alias("n_rows"),
        weighted(is_temp).alias("n_temperature"),
        weighted(is_temp & reason.isNull()).alias("n_valid"),
        weighted(is_temp & (reason == BAD_VALUE)).alias("n_bad_value"),
        weighted(is_temp & (reason == BAD_YEAR)).alias("n_bad_year"),
        weighted(F.coalesce(obs_year < file_year, F.lit(False))).alias("n_late"),
        F.sum(n - 1).alias("n_repeated"),
    ).select("source_file", *[F.col(c).cast("long").alias(c) for c in (
        "n_rows", "n_temperature", "n_valid", "n_bad_value", "n_bad_year", "n_late",
        "n_repeated")]))
