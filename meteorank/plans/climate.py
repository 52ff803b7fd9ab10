"""Named climate queries over a folder of stored tables.

Each function takes a session and the folder holding the tables and returns a
DataFrame with the query's documented columns.  Scans are pruned to the columns
a query uses, so Parquet reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteorank import tables
from meteorank.operators import climate, readings as rd
from meteorank.session import new_work_path
from meteorank.sources import outcomes, reports

READING_COLS = tables.READING_FIELDS


def _readings(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    return tables.read_table(spark, folder, tables.READINGS, READING_COLS + (extra or []))


def filter_elements(spark: SparkSession, folder: str,
                    elements: tuple[str, ...] = ("TMIN", "TMAX")) -> DataFrame:
    """Rows of ``readings`` whose element is one of ``elements``, compared exactly."""
    return rd.filter_elements(_readings(spark, folder, ["source_file"]), elements)


def valid_int_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of any element whose value is a signed 32-bit integer."""
    return rd.valid_int_readings(_readings(spark, folder))


def valid_float_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of any element whose value parses as a floating-point number."""
    return rd.valid_float_readings(_readings(spark, folder))


def station_mean_tmax(spark: SparkSession, folder: str) -> DataFrame:
    """Mean TMAX per station over values that parse as numbers."""
    return climate.station_mean_tmax(_readings(spark, folder))


def station_mean_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated mean TMIN and TMAX per station over valid integer readings."""
    return climate.station_mean_min_max(_readings(spark, folder))


def station_mean_min_max_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact (fractional) mean TMIN and TMAX per station."""
    return climate.station_mean_min_max(_readings(spark, folder), mode=climate.EXACT)


def station_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Mergeable per-station sums and counts."""
    return climate.station_summaries(_readings(spark, folder))


def station_summaries_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per yearly source file and station: the sums and counts a separate run over that
    file would store.  Merged by station they equal ``station_summaries``."""
    return climate.station_summaries(_readings(spark, folder, ["source_file"]),
                                     keys=("source_file", "station_id"))


def station_year_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Mergeable per-station-year sums and counts."""
    return climate.station_year_summaries(_readings(spark, folder))


def merge_station_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """All stored summary rows added up per station."""
    stored = tables.read_table(spark, folder, tables.STATION_SUMMARIES)
    return climate.merge_summaries(stored, ["station_id"])


def station_year_means(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated mean TMIN and TMAX per complete station-year."""
    return climate.station_year_means(_readings(spark, folder))


def station_series(spark: SparkSession, folder: str) -> DataFrame:
    """Year-ordered series of truncated means per station."""
    return climate.station_series(_readings(spark, folder))


def secondary_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Station-year means laid out with each station in one partition, years ascending."""
    return climate.secondary_sort(climate.station_year_means(_readings(spark, folder)))


def station_means_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated means per station from the stored summaries plus the new readings."""
    stored = tables.read_table(spark, folder, tables.STATION_SUMMARIES)
    fresh = climate.station_summaries(_readings(spark, folder))
    merged = climate.merge_summaries([stored, fresh], ["station_id"])
    return climate.means_from_summaries(merged, ["station_id"])


def station_series_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly series per station from stored station-year summaries plus new readings."""
    keys = ["station_id", "year"]
    stored = tables.read_table(spark, folder, tables.STATION_SUMMARIES)
    fresh = climate.station_year_summaries(_readings(spark, folder))
    merged = climate.merge_summaries([stored, fresh], keys)
    return climate.series_from_year_summaries(merged)


def incomplete_station_years(spark: SparkSession, folder: str) -> DataFrame:
    """Station-years with valid readings of only one temperature element."""
    return climate.incomplete_station_years(_readings(spark, folder))


def approx_station_count_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct stations per observation year."""
    df = tables.read_table(spark, folder, tables.READINGS, ["station_id", "obs_date"])
    return climate.station_count_by_year(df)


def station_count_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct stations per observation year."""
    df = tables.read_table(spark, folder, tables.READINGS, ["station_id", "obs_date"])
    return climate.exact_station_count_by_year(df)


def duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``readings`` that occur more than once, with their number of copies."""
    return rd.duplicate_readings(tables.read_table(spark, folder, tables.READINGS))


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that arrived in a later yearly file than their observation year."""
    df = _readings(spark, folder, ["source_file", "loaded_at"])
    return rd.late_readings(df).select(
        "station_id", "obs_date", "element", "value_raw", "source_file", "loaded_at",
        "obs_year", "file_year")


def reading_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file data-quality report."""
    return rd.reading_quality_by_file(tables.read_table(spark, folder, tables.READINGS))


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Records and positional fields parsed from the stored raw lines."""
    lines = tables.read_table(spark, folder, tables.READING_LINES)
    return rd.parse_reading_lines(lines)


def rejected_temperature_readings(spark: SparkSession, folder: str) -> DataFrame:
    """TMIN and TMAX rows that fail validation, with the reason."""
    _, rejected = rd.split_temperature_readings(
        _readings(spark, folder, ["source_file", "loaded_at"]))
    return rejected


def station_report_sink(spark: SparkSession, folder: str,
                        layout: str = reports.MIN_MAX) -> DataFrame:
    """Truncated station means written as the text report and read back as lines."""
    path = new_work_path(spark, "station-report")
    reports.write_station_report(station_mean_min_max(spark, folder), path, layout)
    return reports.read_report(spark, path)


def series_report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Station series written as the text report and read back as lines."""
    path = new_work_path(spark, "series-report")
    reports.write_series_report(station_series(spark, folder), path)
    return reports.read_report(spark, path)


def reading_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write temperature rows to the work folder, valid ones apart from rejected ones with
    their reason; returns the rejected."""
    path = new_work_path(spark, "reading-quarantine")
    judged = rd.judged_temperature_readings(_readings(spark, folder, ["source_file", "loaded_at"]))
    outcomes.write_outcomes(judged, path)
    return outcomes.read_outcome(spark, path, judged.schema, outcomes.QUARANTINE)


# Expected-result SQL (DuckDB dialect) stating what the queries above return, over views
# named after the stored tables.  Tests run it on the same tables and compare.

_COUNTED = """
  SELECT station_id, element, obs_date, CAST(value_raw AS BIGINT) AS v,
         CASE WHEN regexp_full_match(substring(obs_date, 1, 4), '[+-]?[0-9]+')
              THEN CAST(substring(obs_date, 1, 4) AS INTEGER) END AS year
  FROM readings
  WHERE element IN ('TMIN', 'TMAX')
    AND regexp_full_match(value_raw, '[+-]?[0-9]+')
    AND TRY_CAST(value_raw AS INTEGER) IS NOT NULL
"""

_SUMS = """
    CAST(sum(CASE WHEN element = 'TMIN' THEN v ELSE 0 END) AS BIGINT) AS min_sum,
    count(*) FILTER (WHERE element = 'TMIN') AS min_count,
    CAST(sum(CASE WHEN element = 'TMAX' THEN v ELSE 0 END) AS BIGINT) AS max_sum,
    count(*) FILTER (WHERE element = 'TMAX') AS max_count
"""

STATION_SUMMARIES_SQL = f"""
SELECT station_id, {_SUMS}
FROM ({_COUNTED}) c GROUP BY station_id
"""

STATION_YEAR_SUMMARIES_SQL = f"""
SELECT station_id, year, {_SUMS}
FROM ({_COUNTED}) c WHERE year IS NOT NULL GROUP BY station_id, year
"""

STATION_MEAN_MIN_MAX_SQL = f"""
SELECT station_id,
  CASE WHEN min_count > 0 AND max_count > 0 THEN CAST(min_sum // min_count AS DOUBLE) END AS mean_tmin,
  CASE WHEN min_count > 0 AND max_count > 0 THEN CAST(max_sum // max_count AS DOUBLE) END AS mean_tmax
FROM ({STATION_SUMMARIES_SQL}) s
"""

STATION_MEAN_MIN_MAX_EXACT_SQL = f"""
SELECT station_id,
  CASE WHEN min_count > 0 AND max_count > 0 THEN min_sum / min_count END AS mean_tmin,
  CASE WHEN min_count > 0 AND max_count > 0 THEN max_sum / max_count END AS mean_tmax
FROM ({STATION_SUMMARIES_SQL}) s
"""

STATION_YEAR_MEANS_SQL = f"""
SELECT station_id, year,
  CAST(min_sum // min_count AS DOUBLE) AS mean_tmin,
  CAST(max_sum // max_count AS DOUBLE) AS mean_tmax
FROM ({STATION_YEAR_SUMMARIES_SQL}) s WHERE min_count > 0 AND max_count > 0
"""

_FLOAT_TEXT = r"\s*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\s*"

STATION_MEAN_TMAX_SQL = f"""
SELECT station_id, avg(CAST(trim(value_raw, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE)) AS mean_tmax
FROM readings
WHERE element = 'TMAX' AND regexp_full_match(value_raw, '{_FLOAT_TEXT}')
GROUP BY station_id
"""

VALID_INT_READINGS_SQL = """
SELECT station_id, obs_date, element, value_raw, CAST(value_raw AS INTEGER) AS value
FROM readings
WHERE regexp_full_match(value_raw, '[+-]?[0-9]+') AND TRY_CAST(value_raw AS INTEGER) IS NOT NULL
"""

VALID_FLOAT_READINGS_SQL = f"""
SELECT station_id, obs_date, element, value_raw,
       CAST(trim(value_raw, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) AS value
FROM readings WHERE regexp_full_match(value_raw, '{_FLOAT_TEXT}')
"""

FILTER_ELEMENTS_SQL = """
SELECT station_id, obs_date, element, value_raw, source_file
FROM readings WHERE element IN ('TMIN', 'TMAX')
"""

MERGE_STATION_SUMMARIES_SQL = """
SELECT station_id, CAST(sum(min_sum) AS BIGINT) AS min_sum, CAST(sum(min_count) AS BIGINT) AS min_count,
       CAST(sum(max_sum) AS BIGINT) AS max_sum, CAST(sum(max_count) AS BIGINT) AS max_count
FROM station_summaries GROUP BY station_id
"""

STATION_MEANS_INCREMENTAL_SQL = f"""
WITH merged AS (
  SELECT station_id, sum(min_sum) AS min_sum, sum(min_count) AS min_count,
         sum(max_sum) AS max_sum, sum(max_count) AS max_count
  FROM (SELECT station_id, min_sum, min_count, max_sum, max_count FROM station_summaries
        UNION ALL {STATION_SUMMARIES_SQL}) u
  GROUP BY station_id)
SELECT station_id,
  CASE WHEN min_count > 0 AND max_count > 0 THEN CAST(CAST(min_sum AS BIGINT) // CAST(min_count AS BIGINT) AS DOUBLE) END AS mean_tmin,
  CASE WHEN min_count > 0 AND max_count > 0 THEN CAST(CAST(max_sum AS BIGINT) // CAST(max_count AS BIGINT) AS DOUBLE) END AS mean_tmax
FROM merged
"""

INCOMPLETE_STATION_YEARS_SQL = f"""
SELECT station_id, year,
  CASE WHEN min_count = 0 THEN 'TMIN' ELSE 'TMAX' END AS missing_element,
  min_count + max_count AS n_present
FROM ({STATION_YEAR_SUMMARIES_SQL}) s
WHERE (min_count = 0) <> (max_count = 0)
"""

DUPLICATE_READINGS_SQL = """
SELECT station_id, obs_date, element, value_raw, m_flag, q_flag, s_flag, obs_time,
       source_file, loaded_at, count(*) AS copies
FROM readings
GROUP BY ALL HAVING count(*) > 1
"""

_YEAR_OF = """CASE WHEN regexp_full_match(substring({c}, 1, 4), '[+-]?[0-9]+')
                THEN CAST(substring({c}, 1, 4) AS INTEGER) END"""

LATE_READINGS_SQL = f"""
SELECT * FROM (
  SELECT station_id, obs_date, element, value_raw, source_file, loaded_at,
         {_YEAR_OF.format(c='obs_date')} AS obs_year,
         {_YEAR_OF.format(c='source_file')} AS file_year
  FROM readings) r
WHERE obs_year < file_year
"""

_REASON = f"""CASE WHEN NOT coalesce(regexp_full_match(value_raw, '[+-]?[0-9]+')
                                  AND TRY_CAST(value_raw AS INTEGER) IS NOT NULL, false)
                 THEN 'bad_value'
                 WHEN {_YEAR_OF.format(c='obs_date')} IS NULL THEN 'bad_year' END"""

REJECTED_TEMPERATURE_READINGS_SQL = f"""
SELECT * FROM (
  SELECT station_id, obs_date, element, value_raw, source_file, loaded_at, {_REASON} AS reason
  FROM readings WHERE element IN ('TMIN', 'TMAX')) r
WHERE reason IS NOT NULL
"""

READING_QUALITY_BY_FILE_SQL = f"""
WITH d AS (
  SELECT *, count(*) AS copies FROM readings GROUP BY ALL),
j AS (
  SELECT source_file, copies, element IN ('TMIN', 'TMAX') AS is_temp, {_REASON} AS reason,
         {_YEAR_OF.format(c='obs_date')} < {_YEAR_OF.format(c='source_file')} AS late
  FROM d)
SELECT source_file,
  CAST(sum(copies) AS BIGINT) AS n_rows,
  CAST(sum(CASE WHEN is_temp THEN copies ELSE 0 END) AS BIGINT) AS n_temperature,
  CAST(sum(CASE WHEN is_temp AND reason IS NULL THEN copies ELSE 0 END) AS BIGINT) AS n_valid,
  CAST(sum(CASE WHEN is_temp AND reason = 'bad_value' THEN copies ELSE 0 END) AS BIGINT) AS n_bad_value,
  CAST(sum(CASE WHEN is_temp AND reason = 'bad_year' THEN copies ELSE 0 END) AS BIGINT) AS n_bad_year,
  CAST(sum(CASE WHEN coalesce(late, false) THEN copies ELSE 0 END) AS BIGINT) AS n_late,
  CAST(sum(copies - 1) AS BIGINT) AS n_repeated
FROM j GROUP BY source_file
"""

STATION_COUNT_BY_YEAR_SQL = f"""
SELECT year, count(DISTINCT station_id) AS n_stations
FROM (SELECT station_id, {_YEAR_OF.format(c='obs_date')} AS year FROM readings) r
WHERE year IS NOT NULL GROUP BY year
"""

STATION_SUMMARIES_BY_FILE_SQL = """
WITH c AS (
  SELECT source_file, station_id, element, CAST(value_raw AS BIGINT) AS v FROM readings
  WHERE element IN ('TMIN', 'TMAX') AND regexp_full_match(value_raw, '[+-]?[0-9]+')
    AND TRY_CAST(value_raw AS INTEGER) IS NOT NULL)
SELECT source_file, station_id,
  CAST(sum(CASE WHEN element = 'TMIN' THEN v ELSE 0 END) AS BIGINT) AS min_sum,
  count(*) FILTER (WHERE element = 'TMIN') AS min_count,
  CAST(sum(CASE WHEN element = 'TMAX' THEN v ELSE 0 END) AS BIGINT) AS max_sum,
  count(*) FILTER (WHERE element = 'TMAX') AS max_count
FROM c GROUP BY source_file, station_id
"""
