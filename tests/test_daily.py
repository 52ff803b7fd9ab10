"""Daily observations, spells, anomalies and quantiles: small cases made up for the tests, plain
loops, and expected-result SQL over the stored tables."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, compare_with_sql
from meteorank.operators import climate, daily
from meteorank.plans import daily as plans
from meteorank.plans import station_jobs

SCHEMA = "station_id string, obs_date string, element string, value_raw string, loaded_at timestamp"


def reading(day, element="TMAX", value="1", hour=0, station="S"):
    return station, day, element, value, datetime(1900, 1, 1, hour)


@pytest.mark.parametrize("query,sql", [
    (plans.daily_observations_job, plans.DAILY_OBSERVATIONS_SQL),
    (plans.temperature_spells, plans.TEMPERATURE_SPELLS_SQL),
    (plans.monthly_climate_job, plans.MONTHLY_CLIMATE_SQL),
    (plans.suspect_temperatures_job, plans.SUSPECT_TEMPERATURES_SQL)])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_queries_match_expected_sql(spark, data_dir, query, sql, tables):
    folder = str(data_dir / tables)
    compare_with_sql(query(spark, folder), sql, folder)


def test_latest_valid_delivery_wins(spark, scratch):
    rows = [reading("18840301", value="5", hour=1), reading("18840301", value="9", hour=3),
            reading("18840301", value="-7", hour=3), reading("18840301", value="n/a", hour=4),
            reading("18840301", "TMIN", "-9999"), reading("00010101", "PRCP", "+3"),
            reading("18840229", "SNOW", "2"), reading("18830229"), reading("00000101"),
            reading("1884-03-02"), reading(None), reading("18840301", "tmax"), reading("18840301", None),
            reading("18840301", value=None), reading("18840301", value="2147483648"),
            reading("１８８４0301"), reading("18840301\n")]
    random.Random(0).shuffle(rows)
    table = spark.createDataFrame(rows * 2, SCHEMA)
    found = station_jobs.daily_observations_job(table, f"{scratch}/days", f"{scratch}/rejected")
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (date(1, 1, 1), None, None, 3, None, None, None),
        (date(1884, 2, 29), None, None, None, 2, None, None),
        (date(1884, 3, 1), -9999, 9, None, None, None, None)]
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert {r.reason: r["count"] for r in rejected.groupBy("reason").count().collect()} == {
        "bad_date": 12, "bad_value": 6, "other_element": 4}


def plain_spells(days):
    """``days``: {date: (tmin, tmax)} of one station."""
    found = []
    for kind, column, sign in (("hot", 1, 1), ("cold", 0, -1)):
        values = {d: sign * v[column] for d, v in days.items() if v[column] not in (None, -9999)}
        months = defaultdict(list)
        for d, v in values.items():
            months[d.month].append(v)
        extreme = [d for d in sorted(values)
                   if (values[d] - 50) * len(months[d.month]) >= sum(months[d.month])]
        run = []
        for d in [*extreme, None]:
            if run and d != run[-1] + timedelta(1):
                if len(run) >= 3:
                    found.append(("S", kind, run[0], run[-1], len(run), sign * max(values[x] for x in run)))
                run = []
            run.append(d)
    return sorted(found)


def test_spells_match_a_plain_loop(spark):
    rng = random.Random(3)
    days, level = {}, 0
    for i in range(1500):
        level = rng.choice([0, 0, 0, 90, -90]) if rng.random() < 0.3 else level
        if rng.random() < 0.95:
            days[date(1880, 1, 1) + timedelta(i)] = (rng.choice([level, level - 5, None, -9999]),
                                                    rng.choice([level, level + 5, level + 9]))
    table = spark.createDataFrame([("S", d, *v) for d, v in days.items()],
                                  "station_id string, obs_date date, tmin int, tmax int")
    expected = plain_spells(days)
    assert {kind for _, kind, *_ in expected} == {"hot", "cold"}
    assert sorted(map(tuple, daily.temperature_spells(table).collect())) == expected


def test_anomalies_are_relative_to_each_station_and_add_up_to_zero(spark):
    means = spark.createDataFrame(
        [("warm", 1880, 100.0, 200.0), ("warm", 1881, 104.0, 210.0), ("cold", 1881, -50.0, 0.0),
         ("cold", 1882, -60.0, 3.0), ("once", 1882, 0.0, 999.0)],
        "station_id string, year int, mean_tmin double, mean_tmax double")
    found = climate.yearly_anomalies(means).collect()
    assert_same_rows(found, [(1880, 1, -2.0, -5.0), (1881, 2, 3.5, 1.75), (1882, 1, -5.0, 1.5)])
    assert sum(r.n_stations * r.tmin_anomaly for r in found) == pytest.approx(0)


def test_quantiles_keep_their_error_when_files_are_added(spark, small, scratch):
    readings = spark.read.parquet(f"{small}/readings.parquet")
    files = sorted(r[0] for r in readings.select("source_file").distinct().collect())
    for file in random.Random(1).sample(files, len(files)):
        found = station_jobs.temperature_quantiles_job(
            readings.where(readings.source_file == file), f"{scratch}/sketches")
    values = defaultdict(list)
    for r in climate.counted_readings(readings).select("station_id", "element", "value").collect():
        values[r.station_id, r.element].append(r.value)
    rows = found.collect()
    assert {(r.station_id, r.element): r.n_values for r in rows} == {k: len(v) for k, v in values.items()}
    for r in rows:
        own = values[r.station_id, r.element]
        assert r.p05 <= r.p50 <= r.p95
        for share, point in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert sum(v < point for v in own) <= (share + 0.01) * len(own)
            assert sum(v <= point for v in own) >= (share - 0.01) * len(own)


def test_suspect_temperatures(spark, scratch):
    start = date(1880, 1, 1)
    days = [(start + timedelta(i), *v) for i, v in enumerate(
        # Spikes up and down, one on a day next to a missing reading, and a fall of 249.
        [(0, 100), (0, 350), (-250, 100), (0, 100), (300, 100), (None, 110), (300, -9999), (0, 110),
         (1, 360), (0, 2147483647), (0, 578), (-894, 577), (0, 328), (0, 577)])]
    # Nineteen equal values are no sign of a stuck instrument; twenty are, over a gap too.
    days += [(date(1881, 1, 1) + timedelta(i), None, 7) for i in range(19)]
    days += [(date(1882, 1, 1) + timedelta(i * (1 + i // 10)), None, -9999 if i == 5 else 8) for i in range(21)]
    table = spark.createDataFrame([("S", *d) for d in days], "station_id string, obs_date date, tmin int, tmax int")
    rows = daily.judged_temperatures(table).collect()
    found = {(r.obs_date, r.element, r.reason) for r in rows if r.reason}
    at = lambda i: start + timedelta(i)
    assert {f for f in found if f[0].year == 1880} == {
        (at(1), "TMAX", "spike"), (at(2), "TMIN", "spike"), (at(4), "TMIN", "inconsistent"),
        (at(4), "TMAX", "inconsistent"), (at(6), "TMAX", "impossible"), (at(9), "TMAX", "impossible"),
        (at(10), "TMAX", "impossible"), (at(11), "TMIN", "spike")}
    assert {f[2] for f in found if f[0].year == 1881} == set()
    assert len([f for f in found if f[0].year > 1881 and f[2] == "stuck"]) == 20
    judged = {(r.obs_date, r.element) for r in rows}
    assert len(judged) == sum(v is not None for d in days for v in d[1:])
    assert judged - {f[:2] for f in found} == {(r.obs_date, r.element) for r in rows if not r.reason}


def test_only_temperatures_are_searched_for_suspects(spark, scratch, monkeypatch):
    rows = [reading("18840301", "TMIN", "-9999"), reading("18840301", "TMAX", "5"), reading("18840301", "PRCP", "3"),
            reading("18840302", "PRCP", "-9999"), reading("18840302", "tmax", "999"), reading("18840302", None, "999"),
            reading("18840303", "TMAX", None), reading("18840304", "TMAX", "999"), reading("18840304", "TMAX", "999")]
    seen, whole = [], daily.daily_observations
    monkeypatch.setattr(daily, "daily_observations", lambda table, *args: seen.append(table) or whole(table, *args))
    found = station_jobs.suspect_temperatures_job(spark.createDataFrame(rows, SCHEMA), f"{scratch}/judged")
    assert_same_rows(found.collect(), [("S", date(1884, 3, 1), "TMIN", -9999, "impossible"),
                                       ("S", date(1884, 3, 4), "TMAX", 999, "impossible")])
    clean = spark.read.parquet(f"{scratch}/judged/outcome=clean").select("obs_date", "element", "value")
    assert_same_rows(clean.collect(), [(date(1884, 3, 1), "TMAX", 5)])
    assert {r.element for r in seen[0].collect()} == {"TMIN", "TMAX"}


def test_more_readings_go_to_more_tasks(spark, scratch):
    days = [f"{1880 + i // 28}02{1 + i % 28:02}" for i in range(200)]
    rows = [reading(day, element, "5", station=station) for day in days for element in ("TMIN", "TMAX")
            for station in "ABCDEFGH"]
    table = spark.createDataFrame(rows, SCHEMA).repartition(2)
    for readings_per_task, tasks in ((1_000_000, spark.sparkContext.defaultParallelism), (100, 32)):
        path = f"{scratch}/{readings_per_task}"
        assert station_jobs.suspect_temperatures_job(table, path, readings_per_task).count() == len(rows)
        # Series are dealt by a hash, so some tasks get none and write no file.
        files = spark.read.parquet(path).select(F.input_file_name()).distinct().count()
        assert tasks / 4 < files <= tasks


def test_stuck_values_are_found_in_one_sort(spark):
    runs = [(3, 20), (4, 19), (3, 1), (9999, 25), (3, 19), (5, 41), (None, 30), (5, 1), (6, 19), (7, 20)]
    values = {date(1880, 1, 1) + timedelta(i): value for i, value in enumerate(v for v, n in runs for _ in range(n))}
    usable = [(day, value) for day, value in values.items() if value not in (None, 9999)]
    same = [list(run) for _, run in groupby(usable, key=lambda x: x[1])]
    table = spark.createDataFrame([("S", day, None, value) for day, value in values.items()],
                                  "station_id string, obs_date date, tmin int, tmax int")
    judged = daily.judged_temperatures(table)
    stuck = judged.where("reason = 'stuck'").select("obs_date", "value").collect()
    assert_same_rows(stuck, [row for run in same if len(run) >= 20 for row in run])
    assert len(stuck) == 20 + 20 + 42 + 20
    plan = spark._jvm.PythonSQLUtils.explainString(judged._jdf.queryExecution(), "simple")
    assert plan.count("Sort [") == 1
