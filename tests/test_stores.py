"""Versioned stores, the summary upsert and the streaming jobs on small made-up input."""

from __future__ import annotations

import os
from meteorank.plans import climate as climate_plans
from meteorank.streaming import jobs as streams
from helpers import assert_same_rows


def test_stream_restart_resumes(spark, scratch):
    schema = "station_id string, obs_date string, element string, value_raw string"
    source, store, ck = f"{scratch}/in", f"{scratch}/store", f"{scratch}/ck"
    rows = [("A", "18800101", "TMAX", "10"), ("A", "18800102", "TMAX", "20"),
            ("B", "18800101", "TMAX", "x"), ("B", "18800101", "TMAX", "1e1")]
    spark.createDataFrame(rows[:2], schema).write.parquet(f"{source}/one")
    struct = spark.read.parquet(f"{source}/one").schema
    streams.station_tmax_means_stream(spark, f"{source}/one", struct, store, ck).awaitTermination()
    first = {r.station_id: r.mean_tmax for r in streams.read_station_tmax_means(spark, store).collect()}
    assert first == {"A": 15.0}
    # Restart on the same checkpoint: nothing is counted again.
    streams.station_tmax_means_stream(spark, f"{source}/one", struct, store, ck).awaitTermination()
    again = {r.station_id: r.mean_tmax for r in streams.read_station_tmax_means(spark, store).collect()}
    assert again == first


def test_quarantined_readings_are_the_rejected_ones(spark, small):
    stored = climate_plans.reading_quarantine(spark, small)
    rejected = climate_plans.rejected_temperature_readings(spark, small)
    assert stored.columns == rejected.columns
    assert_same_rows(stored.collect(), rejected.collect())
