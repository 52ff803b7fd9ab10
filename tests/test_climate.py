"""Climate operators: hand-checked golden rows, odd values, and the expected-result SQL
on the stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meteorank.operators import climate, readings as rd
from meteorank.plans import climate as plans
from helpers import assert_same_rows, compare_with_sql

# Made-up readings for the test, including malformed values.
GOLDEN_LINES = [
    "W1,18800101,TMAX,10,,,X,",
    "W1,18800102,TMAX,15",
    "W1,18800101,TMIN,-3",
    "W1,18800102,TMIN,-4",
    "W1,18810101,TMAX,+20",
    "W1,18810101,TMIN,5",
    "W1,18810101,PRCP,99",
    "W2,18800101,TMAX,30",
    "W2,18800102,TMAX,12.5",
    "W3,18800101,TMAX,8",
    "W3,18810101,TMAX,4",
    "W3,18810101,TMIN,-2",
    "W3,18810102,TMIN,n/a",
    "W4,18800101,PRCP,1",
    "W4,18800101,tmax,7",
]


@pytest.fixture(scope="module")
def golden(spark):
    lines = spark.createDataFrame([("1880.csv", line) for line in GOLDEN_LINES],
                                  "file_name string, line string")
    return rd.parse_reading_lines(lines)


def test_golden_summaries_and_means(golden):
    summaries = climate.station_summaries(golden).collect()
    assert_same_rows(summaries, [("W1", -2, 3, 45, 3), ("W2", 0, 0, 30, 1), ("W3", -2, 1, 12, 2)])
    means = climate.station_mean_min_max(golden).collect()
    assert_same_rows(means, [("W1", 0.0, 15.0), ("W2", None, None), ("W3", -2.0, 6.0)])
    tmax = climate.station_mean_tmax(golden).collect()
    assert_same_rows(tmax, [("W1", 15.0), ("W2", 21.25), ("W3", 6.0)])


def test_golden_series(golden):
    rows = {r.station_id: [tuple(p) for p in r.series]
            for r in climate.station_series(golden).collect()}
    assert rows == {"W1": [(1880, -3.0, 12.0), (1881, 5.0, 20.0)], "W2": [],
                    "W3": [(1881, -2.0, 4.0)]}
    year_means = climate.station_year_means(golden).collect()
    assert_same_rows(year_means, [("W1", 1880, -3.0, 12.0), ("W1", 1881, 5.0, 20.0),
                                  ("W3", 1881, -2.0, 4.0)])


def test_odd_lines(spark):
    # Made-up lines: blank, short, several records on a line, bad years, overflow.
    lines = spark.createDataFrame(
        [("f", ""), ("f", "W5,18800101"), ("f", "W5,18800101,TMAX,"),
         ("f", "W5,18800101,TMAX,4 W5,18800101,TMIN,2"), ("f", "W6,xx,TMAX,4"),
         ("f", "W6,xx,TMIN,-7"), ("f", "W6,xx,TMIN,0"),
         ("f", "W7,18800101,TMAX,2147483648"), ("f", "W8,18800101,TMAX,2147483647"),
         ("f", "W8,18800101,TMAX,2147483647\tW8,18800101,TMIN,1")],
        "file_name string, line string")
    readings = rd.parse_reading_lines(lines)
    assert readings.where(F.col("station_id") == "W5").count() == 4
    summaries = {r.station_id: tuple(r)[1:] for r in climate.station_summaries(readings).collect()}
    assert summaries["W5"] == (2, 1, 4, 1)
    assert summaries["W8"] == (1, 1, 4294967294, 2)
    assert "W7" not in summaries
    # -7 over 2 truncates toward zero.
    means = {r.station_id: (r.mean_tmin, r.mean_tmax)
             for r in climate.station_mean_min_max(readings).collect()}
    assert means["W6"] == (-3.0, 4.0)
    assert climate.station_year_summaries(readings).where("station_id = 'W6'").count() == 0
    tmax = {r.station_id: r.mean_tmax for r in climate.station_mean_tmax(readings).collect()}
    assert tmax["W7"] == 2147483648.0


def test_value_forms(spark):
    values = ["+20", " 7", "12.5", "1e2", "NaN", "-Infinity", "9999.", "--5", "n/a", "",
              "2147483648", "-2147483648", "١٢", None]
    df = spark.createDataFrame([("S", "18800101", "TMAX", v) for v in values],
                               "station_id string, obs_date string, element string, value_raw string")
    ints = {r.value_raw: r.value for r in rd.valid_int_readings(df).collect()}
    assert ints == {"+20": 20, "-2147483648": -2147483648}
    floats = {r.value_raw for r in rd.valid_float_readings(df).collect()}
    assert floats == {"+20", " 7", "12.5", "1e2", "NaN", "-Infinity", "9999.", "2147483648",
                      "-2147483648"}


def test_a_larger_table_is_counted_by_more_tasks(spark):
    # Made-up rows for the test: 20,000 distinct ones, half of them twice.
    rows = spark.range(30000).selectExpr("id % 20000 AS id", "concat('S', id % 20000 % 7) AS station_id")
    copies = rd.row_copies(rows, rows_per_task=500).withColumn("task", F.spark_partition_id())
    per_task = copies.groupBy("task").agg(F.count("*").alias("n"),
                                          F.sum("copies").alias("copies")).collect()
    assert sum(r.n for r in per_task) == 20000 and sum(r.copies for r in per_task) == 30000
    assert max(r.copies for r in per_task) < 1000


def test_merge_is_split_independent(spark, small):
    readings = spark.read.parquet(f"{small}/readings.parquet")
    a, b = readings.randomSplit([0.3, 0.7], seed=7)
    merged = climate.merge_summaries([climate.station_summaries(a), climate.station_summaries(b)])
    assert_same_rows(merged.collect(), climate.station_summaries(readings).collect())


def test_secondary_sort_layout(spark, small):
    df = plans.secondary_sort(spark, small)
    parts = df.rdd.glom().map(lambda rows: [(r.station_id, r.year) for r in rows]).collect()
    seen = set()
    for rows in parts:
        runs = []
        for station, year in rows:
            if not runs or runs[-1][0] != station:
                runs.append((station, [year]))
            else:
                runs[-1][1].append(year)
        for station, years in runs:
            assert station not in seen
            seen.add(station)
            assert years == sorted(years)
    assert df.count() == plans.station_year_means(spark, small).count()


SQL_CHECKS = [
    (plans.station_summaries, plans.STATION_SUMMARIES_SQL),
    (plans.station_year_summaries, plans.STATION_YEAR_SUMMARIES_SQL),
    (plans.station_mean_min_max, plans.STATION_MEAN_MIN_MAX_SQL),
    (plans.station_mean_min_max_exact, plans.STATION_MEAN_MIN_MAX_EXACT_SQL),
    (plans.station_year_means, plans.STATION_YEAR_MEANS_SQL),
    (plans.station_mean_tmax, plans.STATION_MEAN_TMAX_SQL),
    (plans.valid_int_readings, plans.VALID_INT_READINGS_SQL),
    (plans.valid_float_readings, plans.VALID_FLOAT_READINGS_SQL),
    (plans.filter_elements, plans.FILTER_ELEMENTS_SQL),
    (plans.merge_station_summaries, plans.MERGE_STATION_SUMMARIES_SQL),
    (plans.station_means_incremental, plans.STATION_MEANS_INCREMENTAL_SQL),
    (plans.incomplete_station_years, plans.INCOMPLETE_STATION_YEARS_SQL),
    (plans.duplicate_readings, plans.DUPLICATE_READINGS_SQL),
    (plans.late_readings, plans.LATE_READINGS_SQL),
    (plans.rejected_temperature_readings, plans.REJECTED_TEMPERATURE_READINGS_SQL),
    (plans.reading_quality_by_file, plans.READING_QUALITY_BY_FILE_SQL),
    (plans.station_count_by_year, plans.STATION_COUNT_BY_YEAR_SQL),
    (plans.station_summaries_by_file, plans.STATION_SUMMARIES_BY_FILE_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CHECKS, ids=[q.__name__ for q, _ in SQL_CHECKS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_dir, query, sql, which):
    folder = str(data_dir / which)
    compare_with_sql(query(spark, folder), sql, folder)


def test_station_count_by_year_close(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    approx = {r.year: r.n_stations for r in plans.approx_station_count_by_year(spark, folder).collect()}
    exact = {r.year: r.n for r in
             plans._readings(spark, folder).withColumn("year", F.expr(
                 "CASE WHEN substring(obs_date,1,4) RLIKE '^[+-]?[0-9]+$' "
                 "THEN CAST(substring(obs_date,1,4) AS INT) END"))
             .where("year IS NOT NULL").groupBy("year")
             .agg(F.countDistinct("station_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for year, n in exact.items():
        assert abs(approx[year] - n) <= 0.03 * n


def test_file_summaries_merge_to_the_whole(spark, small):
    merged = climate.merge_summaries(plans.station_summaries_by_file(spark, small))
    assert_same_rows(merged.collect(), plans.station_summaries(spark, small).collect())


def test_integer_text_ends_with_its_last_digit(spark):
    from meteorank.functions.values import int_value
    rows = spark.createDataFrame([("12",), ("12\n",), ("-7",)], "text string")
    assert [r[0] for r in rows.select(int_value("text")).collect()] == [12, None, -7]


def test_approximate_counts_of_small_years(spark):
    from pyspark.sql import functions as F

    from meteorank.operators.climate import station_count_by_year
    # 1,000 years of 20 to 33 stations, made up for the test.
    years = spark.range(1000, 2000).select(
        F.col("id").cast("string").alias("obs_date"),
        F.explode(F.sequence(F.lit(1), 20 + F.col("id") % 14)).alias("n"))
    readings = years.select("obs_date", F.concat_ws("-", "obs_date", "n").alias("station_id"))
    far = [r for r in station_count_by_year(readings).collect()
           if abs(r.n_stations - (20 + r.year % 14)) > 0.03 * (20 + r.year % 14)]
    assert len(far) <= 10
