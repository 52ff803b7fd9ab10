"""Plan shapes: the properties the jobs rely on at scale, read from ``explain``."""

from __future__ import annotations

import pytest

from meteorank.operators import graph as g
from meteorank.operators import pagerank as pr
from meteorank.plans import climate, daily, graph, pages


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [climate.station_mean_min_max, climate.station_mean_tmax,
                                   climate.station_series, climate.reading_quality_by_file,
                                   climate.station_year_summaries])
def test_climate_plans_stay_in_the_jvm(spark, small, query):
    plan = plan_of(query(spark, small))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("query", [climate.duplicate_readings, climate.reading_quality_by_file,
                                   daily.temperature_spells])
def test_readings_are_dealt_out_before_they_are_grouped(spark, small, query):
    before_first_exchange = plan_of(query(spark, small)).split("Exchange hashpartitioning")[-1]
    assert "Scan parquet" in before_first_exchange and "Aggregate" not in before_first_exchange


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = plan_of(climate.station_mean_min_max(spark, small))
    assert "PushedFilters: [In(element, [TMAX,TMIN])]" in plan
    assert "ReadSchema: struct<station_id:string,element:string,value_raw:string>" in plan


def test_one_python_stage_for_link_extraction(spark, small):
    plan = plan_of(pages.build_adjacency(spark, small))
    assert plan.count("BatchEvalPython") == 1


def test_top_k_without_full_sort(spark, small):
    plan = plan_of(graph.top_k_pages(spark, small))
    assert "TakeOrderedAndProject" in plan


def test_pagerank_step_has_one_exchange(spark, small):
    adjacency = spark.read.parquet(f"{small}/adjacency.parquet")
    rows = g.distinct_rows(adjacency)
    prepared = pr.prepare_graph(rows.select("page"), g.link_occurrences(rows))
    with pr.static_plans(spark):
        plan = plan_of(pr.step(prepared, pr.initial_ranks(prepared), mass=0.0))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastExchange" not in plan


@pytest.mark.parametrize("partitions", [3, 8, 20])
def test_pagerank_edges_stay_in_place_for_any_layout(spark, small, partitions):
    rows = g.distinct_rows(spark.read.parquet(f"{small}/adjacency.parquet"))
    prepared = pr.prepare_graph(rows.select("page"), g.link_occurrences(rows), partitions=partitions)
    with pr.static_plans(spark, prepared.partitions):
        first = pr.step(prepared, pr.initial_ranks(prepared), mass=0.0)
        second = pr.step(prepared, first.checkpoint(), mass=0.0)
        for step in (first, second):
            assert plan_of(step).count("Exchange hashpartitioning") == 1


def test_pagerank_step_moves_only_hot_chunks(spark):
    links = [("hub", [f"t{i}" for i in range(40)])] + [(f"t{i}", ["hub"]) for i in range(40)]
    rows = g.distinct_rows(spark.createDataFrame(links, "page string, links array<string>"))
    prepared = pr.prepare_graph(rows.select("page"), g.link_occurrences(rows), chunk_size=8)
    assert prepared.has_hot_sources
    with pr.static_plans(spark):
        plan = plan_of(pr.step(prepared, pr.initial_ranks(prepared), mass=0.0))
    # The contributions exchange, plus the repartition of the hot source's chunk rows.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "REPARTITION_BY_NUM" in plan


def test_graph_of_numbers_keeps_them_as_keys(spark):
    links = spark.createDataFrame([(1, 2), (2, 1), (2, 3)], "src bigint, dst bigint")
    prepared = pr.prepare_graph(links.selectExpr("src AS page"), links)
    assert prepared.edges.schema["dkey"].dataType.simpleString() == "struct<name:bigint,chunk:bigint>"


def test_static_plans_restore_the_setting(spark):
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    with pr.static_plans(spark):
        with pr.static_plans(spark):
            assert spark.conf.get(key) == "false"
        assert spark.conf.get(key) == "false"
    assert spark.conf.get(key) == before
