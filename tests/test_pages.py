"""Page-dump parsing: statuses, link extraction and normalization on hand-built
pages, and the expected-result SQL for the simple splits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from meteorank.operators import pages as pg
from meteorank.operators.search_index import page_words
from meteorank.plans import pages as plans
from helpers import compare_with_sql

# Made-up dump lines for the test, including a malformed page and a line without
# a delimiter.
DUMP = [
    'A:<html><a href="./Out.html"/><div id="bodyContent"><div><a href="./B.html"/></div>'
    '<a href="./C.html"/><a href="./C.html"/></div><a href="./Out.html"/></html>',
    'B:<html><DIV id="BODYCONTENT"><A href="../c/C.html"/>rock & roll: <a href="./X.html"/></DIV></html>',
    'Bad:<html><div id="bodyContent"><a href="./A.html"/><p></div></html>',
    'C:<html><a href="./Out.html"/><div id="bodyContent"><a name="top"/><a href="./A.html"/>'
    '<a href="./User~Z.html"/></div></html>',
    'D:<html><div id="bodyContent"></div></html>',
    'E:<html><div id="bodyContent"><a href="./E.html"/><a href="./%41.html"/></div></html>',
    'F:<html><a href="./A.html"/></html>',
    'Talk~A:<html><div id="bodyContent"><a href="./A.html"/></div></html>',
    "a line without a delimiter",
]


@pytest.fixture(scope="module")
def dump(spark):
    return spark.createDataFrame([(line,) for line in DUMP], "line string")


def test_statuses(dump):
    counts = {r.status: r["count"] for r in pg.parse_status(dump).groupBy("status").count().collect()}
    assert counts == {"ok": 6, "malformed": 1, "excluded_name": 1, "no_delimiter": 1}
    named = {r.page: r.status for r in pg.parse_status(dump).collect()}
    assert named["Bad"] == "malformed" and named["Talk~A"] == "excluded_name"
    assert named[None] == "no_delimiter"


def test_adjacency(dump, spark):
    adjacency = {r.page: list(r.links) for r in pg.build_adjacency(dump).collect()}
    assert adjacency == {"A": ["B", "C", "C"], "B": ["C", "X"], "C": ["A"], "D": [],
                         "E": ["E", "A"], "F": []}


def test_duplicate_lines_and_names(spark):
    # Made-up pages: repeated lines, one name with several pages, a malformed one.
    lines = [
        'P:<html><div id="bodyContent"><a href="./Z.html"/></div></html>',
        'P:<html><div id="bodyContent"><a href="./Z.html"/></div></html>',
        'P:<html><div id="bodyContent"><a href="./Y.html"/><a href="./Y.html"/></div></html>',
        'P:<html><div id="bodyContent"><a href="./Z.html"/></div><p/></html>',
        'invalid_input:<html><div id="bodyContent"><a href="./P.html"/></div></html>',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    adjacency = {r.page: list(r.links) for r in pg.build_adjacency(df).collect()}
    # Distinct lines of P: [Z], [Y, Y] and a second [Z]; lists in ascending order.
    assert adjacency == {"P": ["Y", "Y", "Z", "Z"], "invalid_input": ["P"]}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_split_matches_expected_sql(spark, data_dir, which):
    folder = str(data_dir / which)
    compare_with_sql(plans.filter_page_names(spark, folder), plans.FILTER_PAGE_NAMES_SQL, folder)


def test_quarantine_partitions_lines(spark, small):
    status = plans.page_parse_status(spark, small)
    rejected = plans.page_dump_quarantine(spark, small)
    assert rejected.count() == status.where("status <> 'ok'").count()
    assert set(r.reason for r in rejected.collect()) <= {"no_delimiter", "excluded_name", "malformed"}


def test_audit_counts_every_href_under_its_first_failed_rule(spark):
    hrefs = ["./a/B.html", "x/B.html", ".html", "./a/B.htm", "./a/.html", "./User~x.html", "./C%20D.html"]
    body = "".join(f'<a href="{h}"/>' for h in hrefs)
    page = f'<html><div id="bodyContent">{body}</div></html>'
    lines = [f"P:{page}", f"P:{page}", "Q:<html/>", "Bad~name:<html/>", "R:<html>"]
    found = pg.link_normalization_audit(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert {tuple(r) for r in found.collect()} == {("P", 7, 1, 1, 1, 2, 2), ("Q", 0, 0, 0, 0, 0, 0)}


def test_audit_keeps_the_links_of_the_graph(spark, small):
    audit = {r.page: r for r in plans.link_normalization_audit(spark, small).collect()}
    assert {p: r.n_kept for p, r in audit.items()} == {
        r.page: len(r.links) for r in plans.build_adjacency(spark, small).collect()}
    assert all(r.n_hrefs == sum(r[2:]) for r in audit.values())


def test_quarantine_and_lenient_reader_parse_each_page_once(spark):
    lines = spark.createDataFrame([(line,) for line in DUMP], "line string")
    for parsed in (pg.judged_lines(lines), pg.extract_links_lenient(lines)):
        plan = parsed._jdf.queryExecution().executedPlan().toString()
        assert plan.count("anchors(") == 1
    found = {r.page: (r.well_formed, r.hrefs) for r in pg.extract_links_lenient(lines).collect()}
    assert found["Bad"] == (False, ["./A.html"]) and found["F"] == (True, [])


@pytest.mark.parametrize("read", [
    pg.extract_links, pg.extract_links_lenient, pg.parse_status, pg.build_adjacency,
    pg.link_normalization_audit, page_words])
def test_pages_reach_python_in_small_batches(dump, read):
    plan = read(dump)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
