"""Named queries on daily observations and long-term temperatures, over a folder of stored
tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteorank import tables
from meteorank.operators import daily
from meteorank.plans import station_jobs
from meteorank.session import new_work_path


def _readings(spark: SparkSession, folder: str, extra: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.READINGS, [*tables.READING_FIELDS, extra])


def daily_observations_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per station and day, later deliveries correcting earlier ones, with the
    readings that can't count written to a quarantine."""
    return station_jobs.daily_observations_job(
        tables.read_table(spark, folder, tables.READINGS), new_work_path(spark, "daily"),
        new_work_path(spark, "daily-quarantine"))


def temperature_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's runs of days far warmer or colder than usual."""
    return daily.temperature_spells(daily.daily_observations(_readings(spark, folder, "loaded_at")))


def suspect_temperatures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily temperatures that can't be right, with the reason, set apart from all others."""
    return station_jobs.suspect_temperatures_job(
        _readings(spark, folder, "loaded_at"), new_work_path(spark, "suspect-temperatures"))


def monthly_climate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Temperatures, frost and rain per station and month, written as a table."""
    return station_jobs.monthly_climate_job(
        _readings(spark, folder, "loaded_at"), new_work_path(spark, "monthly-climate"))


def temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and tails per station and element, from sketches stored per
    yearly file."""
    return station_jobs.temperature_quantiles_job(
        _readings(spark, folder, "source_file"), new_work_path(spark, "temperature-sketches"))


# Expected-result SQL (DuckDB dialect), as in the other modules of named queries.

_DAILY_VALUES = """
  SELECT station_id, element, loaded_at, TRY_CAST(value_raw AS INTEGER) AS v,
         TRY_CAST(substring(obs_date, 1, 4) || '-' || substring(obs_date, 5, 2) || '-'
                  || substring(obs_date, 7, 2) AS DATE) AS d
  FROM readings
  WHERE element IN ('TMIN', 'TMAX', 'PRCP', 'SNOW', 'SNWD', 'TOBS')
    AND regexp_full_match(value_raw, '[+-]?[0-9]+') AND TRY_CAST(value_raw AS INTEGER) IS NOT NULL
    AND regexp_full_match(obs_date, '[0-9]{8}') AND obs_date >= '0001'
"""

DAILY_OBSERVATIONS_SQL = f"""
WITH newest AS (
  SELECT station_id, d, element, v FROM ({_DAILY_VALUES}) r WHERE d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, d, element ORDER BY loaded_at DESC, v DESC) = 1)
SELECT station_id, d AS obs_date,
       max(v) FILTER (WHERE element = 'TMIN') AS tmin, max(v) FILTER (WHERE element = 'TMAX') AS tmax,
       max(v) FILTER (WHERE element = 'PRCP') AS prcp, max(v) FILTER (WHERE element = 'SNOW') AS snow,
       max(v) FILTER (WHERE element = 'SNWD') AS snwd, max(v) FILTER (WHERE element = 'TOBS') AS tobs
FROM newest GROUP BY station_id, d
"""

MONTHLY_CLIMATE_SQL = f"""
WITH days AS (
  SELECT station_id, year(obs_date) AS year, month(obs_date) AS month, nullif(tmin, -9999) AS tmin,
         nullif(tmax, -9999) AS tmax, nullif(prcp, -9999) AS prcp
  FROM ({DAILY_OBSERVATIONS_SQL}) o)
SELECT station_id, CAST(year AS INTEGER), CAST(month AS INTEGER), count(tmin), avg(tmin), min(tmin),
       count(*) FILTER (WHERE tmin < 0), count(tmax), avg(tmax), max(tmax), count(prcp),
       CAST(sum(prcp) AS BIGINT)
FROM days GROUP BY station_id, year, month
"""

TEMPERATURE_SPELLS_SQL = f"""
WITH days AS (
  SELECT station_id, obs_date, 'hot' AS kind, tmax AS v FROM ({DAILY_OBSERVATIONS_SQL}) a WHERE tmax <> -9999
  UNION ALL
  SELECT station_id, obs_date, 'cold', -tmin FROM ({DAILY_OBSERVATIONS_SQL}) b WHERE tmin <> -9999),
usual AS (
  SELECT station_id, kind, month(obs_date) AS m, sum(v) AS total, count(*) AS n
  FROM days GROUP BY station_id, kind, m),
far AS (
  SELECT d.* FROM days d JOIN usual u ON d.station_id = u.station_id AND d.kind = u.kind
    AND month(d.obs_date) = u.m WHERE d.v * u.n - u.total >= 50 * u.n),
runs AS (
  SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station_id, kind ORDER BY obs_date) AS INTEGER)
    AS run FROM far)
SELECT station_id, kind, min(obs_date) AS first_day, max(obs_date) AS last_day,
       CAST(count(*) AS INTEGER) AS n_days, CASE WHEN kind = 'hot' THEN max(v) ELSE -max(v) END AS peak
FROM runs GROUP BY station_id, kind, run HAVING count(*) >= 3
"""

SUSPECT_TEMPERATURES_SQL = f"""
WITH days AS (
  SELECT station_id, obs_date, tmin, tmax, CASE WHEN tmin BETWEEN -894 AND 577 THEN tmin END AS low,
         CASE WHEN tmax BETWEEN -894 AND 577 THEN tmax END AS high
  FROM ({DAILY_OBSERVATIONS_SQL}) o),
every AS (
  SELECT station_id, obs_date, 'TMIN' AS element, tmin AS value, low AS v, low > high AS crossed FROM days
  UNION ALL SELECT station_id, obs_date, 'TMAX', tmax, high, low > high FROM days),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, element ORDER BY obs_date)
            - row_number() OVER (PARTITION BY station_id, element, v ORDER BY obs_date) AS run
  FROM every WHERE v IS NOT NULL)
SELECT station_id, obs_date, element, value, 'impossible' AS reason FROM every WHERE value IS NOT NULL AND v IS NULL
UNION ALL SELECT station_id, obs_date, element, value, 'inconsistent' FROM every WHERE crossed
UNION ALL
SELECT e.station_id, e.obs_date, e.element, e.value, 'spike' FROM every e
JOIN every b ON b.station_id = e.station_id AND b.element = e.element AND b.obs_date = e.obs_date - 1
JOIN every a ON a.station_id = e.station_id AND a.element = e.element AND a.obs_date = e.obs_date + 1
WHERE (e.v >= a.v + 250 AND e.v >= b.v + 250) OR (e.v <= a.v - 250 AND e.v <= b.v - 250)
UNION ALL
SELECT station_id, obs_date, element, value, 'stuck' FROM numbered
QUALIFY count(*) OVER (PARTITION BY station_id, element, v, run) >= 20
"""
