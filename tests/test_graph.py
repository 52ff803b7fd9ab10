"""Link-graph tables and PageRank: a hand-checked graph, brute-force ranks with
NumPy, and the expected-result SQL on the stored tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteorank.operators import graph as g
from meteorank.operators import pagerank as pr
from meteorank.operators import ranking
from meteorank.sources import graph_text
from meteorank.plans import graph as plans
from helpers import compare_with_sql, duck

GOLDEN = [("A", ["B", "C", "C"]), ("B", ["C", "X"]), ("C", ["A"]), ("D", []),
          ("E", ["E", "A"]), ("F", None)]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, "page string, links array<string>")


def _ranks(spark, adjacency, **options):
    rows = g.distinct_rows(adjacency)
    ranks, reports = pr.pagerank(rows.select("page"), g.link_occurrences(rows), **options)
    return {r.page: r.rank for r in ranks.collect()}, reports


def test_golden_counts(golden):
    row = g.graph_counts(golden).first()
    assert tuple(row) == (6, 1, 7, 3)
    nodes = {r.page: (r.is_missing, r.out_degree) for r in g.graph_nodes(golden).collect()}
    assert nodes["X"] == (True, 0) and nodes["A"] == (False, 3) and nodes["F"] == (False, 0)


EXPECTED = {
    "one_step": dict(A=0.255612245, B=0.113945578, C=0.215136054, D=0.073469388,
                     E=0.134183673, F=0.073469388, X=0.134183673),
    "ten_steps": dict(A=0.316409839, B=0.134223589, C=0.280913505, D=0.044596554,
                      E=0.077600523, F=0.044596554, X=0.101659435),
    "retain": dict(A=0.158686728, B=0.066875015, C=0.141054329, D=0.142857143,
                   E=0.037287382, F=0.142857143, X=0.310382260),
    "undamped_one": dict(A=0.25, B=0.055555556, C=0.194444444, D=0.0, E=0.083333333,
                         F=0.0, X=0.083333333),
    "undamped_ten": dict(A=0.127603497, B=0.045917192, C=0.116961109, D=0.0,
                         E=0.000162760, F=0.0, X=0.025126725),
}

RUNS = {
    "one_step": dict(iterations=1),
    "ten_steps": dict(iterations=10),
    "retain": dict(iterations=10, dangling=pr.RETAIN),
    "undamped_one": dict(iterations=1, damping=1.0, dangling=pr.DROP, count_missing=False),
    "undamped_ten": dict(iterations=10, damping=1.0, dangling=pr.DROP, count_missing=False),
}


@pytest.mark.parametrize("run", sorted(RUNS))
def test_golden_ranks(spark, golden, run):
    ranks, _ = _ranks(spark, golden, **RUNS[run])
    assert ranks.keys() == EXPECTED[run].keys()
    for page, value in EXPECTED[run].items():
        assert ranks[page] == pytest.approx(value, abs=1e-9)


def test_golden_convergence_and_top(spark, golden):
    ranks, reports = _ranks(spark, golden, iterations=10)
    assert [r.iteration for r in reports] == list(range(1, 11))
    assert reports[0].l1_delta == pytest.approx(0.370068027, abs=1e-9)
    assert reports[-1].l1_delta == pytest.approx(0.000273036, abs=1e-9)
    assert all(r.total_rank == pytest.approx(1.0, abs=1e-12) for r in reports)
    df = spark.createDataFrame(list(ranks.items()), "page string, rank double").select(
        "page", F.round("rank", 9).alias("rank"))
    top = [r.page for r in ranking.top_k_pages(df, 100).orderBy("position").collect()]
    assert top == ["A", "C", "B", "X", "E", "D", "F"]
    distinct = [r.page for r in ranking.top_k_distinct_ranks(df, 100).orderBy("position").collect()]
    assert distinct == ["A", "C", "B", "X", "E", "F"]


def test_empty_graph(spark):
    empty = spark.createDataFrame([], "page string, links array<string>")
    ranks, reports = _ranks(spark, empty)
    assert ranks == {} and reports == []


def test_hot_source_is_split(spark):
    # A page linking to many targets is spread over several chunks; ranks stay exact.
    links = [("hub", [f"t{i}" for i in range(50)] + ["hub"])] + [(f"t{i}", ["hub"]) for i in range(50)]
    df = spark.createDataFrame(links, "page string, links array<string>")
    rows = g.distinct_rows(df)
    chunked, _ = pr.pagerank(rows.select("page"), g.link_occurrences(rows), chunk_size=7)
    plain, _ = pr.pagerank(rows.select("page"), g.link_occurrences(rows))
    a = {r.page: r.rank for r in chunked.collect()}
    b = {r.page: r.rank for r in plain.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-12)


def brute_force(folder, damping=0.85, dangling="redistribute", count_missing=True, steps=10):
    rows = duck(folder).execute(
        "SELECT DISTINCT page, coalesce(links, []::VARCHAR[]) FROM adjacency").fetchall()
    pages = {p for p, _ in rows}
    names = sorted(pages | {d for _, links in rows for d in links})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    out = np.zeros(n)
    src, dst = [], []
    for p, links in rows:
        for d in links:
            src.append(idx[p])
            dst.append(idx[d])
            out[idx[p]] += 1
    src, dst = np.array(src, dtype=int), np.array(dst, dtype=int)
    is_page = np.array([name in pages for name in names])
    if count_missing:
        r, big_n = np.full(n, 1.0 / n), n
    else:
        big_n = int(is_page.sum())
        r = np.where(is_page, 1.0 / big_n, 0.0)
    for _ in range(steps):
        inc = np.bincount(dst, weights=r[src] / out[src], minlength=n)
        if dangling == "redistribute":
            extra = r[out == 0].sum() / big_n
        elif dangling == "retain":
            extra = np.where(out == 0, r, 0.0)
        else:
            extra = 0.0
        r = (1 - damping) / big_n + damping * (inc + extra)
    return {name: r[i] for name, i in idx.items()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,options", [
    (plans.pagerank, {}),
    (plans.pagerank_retain_dangling, {"dangling": "retain"}),
    (plans.pagerank_undamped, {"damping": 1.0, "dangling": "drop", "count_missing": False}),
])
def test_pagerank_matches_brute_force(spark, data_dir, which, query, options):
    folder = str(data_dir / which)
    expected = brute_force(folder, **options)
    got = {r.page: r.rank for r in query(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for page, value in expected.items():
        assert got[page] == pytest.approx(value, rel=1e-9, abs=1e-15)


def test_convergence_until_and_l1(spark, small):
    report = plans.pagerank_convergence(spark, small).orderBy("iteration").collect()
    assert [r.iteration for r in report] == list(range(1, 11))
    assert all(abs(r.total_rank - 1.0) < 1e-9 for r in report)
    assert report[0].l1_delta > report[-1].l1_delta
    converged = plans.pagerank_until_converged(spark, small)
    steps = converged.select("steps").first()[0]
    assert 10 < steps <= 200
    expected = brute_force(small, steps=steps)
    got = {r.page: r.rank for r in converged.collect()}
    assert max(abs(got[p] - expected[p]) for p in expected) < 1e-12


def test_pagerank_step_matches_brute_force(spark, small):
    rows = duck(small).execute(
        "SELECT page, rank, links FROM rank_snapshots "
        "WHERE iteration = (SELECT max(iteration) FROM rank_snapshots)").fetchall()
    names = sorted({p for p, _, _ in rows} | {d for _, _, links in rows for d in links})
    rank = {n: 0.0 for n in names}
    out = {n: 0 for n in names}
    for p, r, links in rows:
        rank[p] = r
        out[p] = len(links)
    n = len(names)
    mass = sum(rank[p] for p in names if out[p] == 0)
    inc = {p: 0.0 for p in names}
    for p, r, links in rows:
        for d in links:
            inc[d] += r / len(links)
    expected = {p: 0.15 / n + 0.85 * (inc[p] + mass / n) for p in names}
    got = {r.page: r.rank for r in plans.pagerank_step(spark, small).collect()}
    assert got.keys() == expected.keys()
    for p in names:
        assert got[p] == pytest.approx(expected[p], rel=1e-12)


def test_sample_is_repeatable(spark, small):
    a = plans.sample_adjacency(spark, small)
    b = plans.sample_adjacency(spark, small).repartition(3)
    assert sorted(a.select("page").collect()) == sorted(b.select("page").collect())
    n = spark.read.parquet(f"{small}/adjacency.parquet").select("page").distinct().count()
    chosen = a.select("page").distinct().count()
    assert abs(chosen - 0.01 * n) <= 4 * (n * 0.01 * 0.99) ** 0.5
    everything = g.sample_pages(spark.read.parquet(f"{small}/adjacency.parquet"), 1.0)
    assert everything.count() == spark.read.parquet(f"{small}/adjacency.parquet").count()


def test_adjacency_text_refuses_bad_names(spark, scratch):
    from meteorank.sources import graph_text
    bad = spark.createDataFrame([("P", ["a, b"])], "page string, links array<string>")
    with pytest.raises(Exception):
        graph_text.write_adjacency_text(bad, f"{scratch}/adj")


SQL_CHECKS = [
    (plans.graph_nodes, plans.GRAPH_NODES_SQL),
    (plans.graph_edges, plans.GRAPH_EDGES_SQL),
    (plans.missing_pages, plans.MISSING_PAGES_SQL),
    (plans.wanted_pages, plans.WANTED_PAGES_SQL),
    (plans.graph_counts, plans.GRAPH_COUNTS_SQL),
    (plans.degree_distribution, plans.DEGREE_DISTRIBUTION_SQL),
    (plans.top_inlinked_pages, plans.TOP_INLINKED_PAGES_SQL),
    (plans.initial_ranks, plans.INITIAL_RANKS_SQL),
    (plans.rank_contributions, plans.RANK_CONTRIBUTIONS_SQL),
    (plans.incoming_rank, plans.INCOMING_RANK_SQL),
    (plans.dangling_mass, plans.DANGLING_MASS_SQL),
    (plans.top_k_pages, plans.TOP_K_PAGES_SQL),
    (plans.top_k_distinct_ranks, plans.TOP_K_DISTINCT_RANKS_SQL),
    (plans.adjacency_text_io, plans.ADJACENCY_TEXT_IO_SQL),
    (plans.rank_snapshot_io, plans.RANK_SNAPSHOT_IO_SQL),
    (plans.rank_changes, plans.RANK_CHANGES_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CHECKS, ids=[q.__name__ for q, _ in SQL_CHECKS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_dir, query, sql, which):
    folder = str(data_dir / which)
    compare_with_sql(query(spark, folder), sql, folder, rel=1e-12)


def test_approx_top_inlinked_within_bounds(spark, small):
    approx = plans.approx_top_inlinked_pages(spark, small).collect()
    exact = plans.graph_nodes(spark, small)
    stats = {r.page: r.in_degree for r in
             g.node_stats(g.distinct_rows(spark.read.parquet(f"{small}/adjacency.parquet"))).collect()}
    total = sum(stats.values())
    for r in approx:
        assert abs(r.n_inlinks - stats[r.page]) <= 0.001 * total
    hundredth = sorted(stats.values(), reverse=True)[99]
    must = {p for p, d in stats.items() if d > hundredth + 0.002 * total}
    assert must <= {r.page for r in approx}
    assert [r.position for r in approx] == list(range(1, len(approx) + 1))
    assert exact.count() > 0


def test_approx_graph_counts(spark, small):
    from meteorank.operators.approximate import graph_counts_estimate
    adjacency = spark.read.parquet(f"{small}/adjacency.parquet")
    exact = g.graph_counts(adjacency).first().asDict()
    assert graph_counts_estimate(adjacency).first().asDict() == exact
    # A sketch much smaller than the graph has to estimate.
    rough = graph_counts_estimate(adjacency, sketch_bits=9).first().asDict()
    assert rough != exact
    for key, value in exact.items():
        assert abs(rough[key] - value) <= 0.2 * exact["n_nodes"]


def test_names_with_line_separators_survive_text(spark, scratch):
    rows = [("a", ["b\u2028c", "d e"]), ("f", []), ("g\u2028", ["h"])]
    graph_text.write_adjacency_text(spark.createDataFrame(rows, "page string, links array<string>"),
                                    f"{scratch}/graph")
    back = graph_text.read_adjacency_text(spark, f"{scratch}/graph").collect()
    assert sorted((r.page, r.links) for r in back) == rows
    empty_name = spark.createDataFrame([("a", [""])], "page string, links array<string>")
    with pytest.raises(Exception, match="cannot be written"):
        graph_text.write_adjacency_text(empty_name, f"{scratch}/refused")


def test_edges_round_trip(spark, small):
    adjacency = spark.read.parquet(f"{small}/adjacency.parquet")
    edges = plans.graph_edges(spark, small)
    rebuilt = g.adjacency_from_edges(adjacency.select("page"), edges)
    combined = {}
    for r in g.distinct_rows(adjacency).collect():
        combined.setdefault(r.page, []).append(list(r.links))
    expected = {p: [x for links in sorted(lists) for x in links] for p, lists in combined.items()}
    assert {r.page: list(r.links) for r in rebuilt.collect()} == expected


def test_query_parameters(spark, small):
    assert plans.top_k_pages(spark, small, k=5).count() == 5
    assert plans.top_inlinked_pages(spark, small, k=7).count() == 7
    ranks = plans.initial_ranks(spark, small, count_missing=False).collect()
    assert abs(sum(r.rank for r in ranks) - 1.0) < 1e-9
    assert min(r.rank for r in ranks) == 0.0
    tuples = plans.top_ranks_sink(spark, small, layout="tuple").orderBy("position").collect()
    assert [tuple(r) for r in tuples] == [tuple(r) for r in
                                          plans.top_k_pages(spark, small).orderBy("position").collect()]


def test_edge_positions_with_a_hot_page(spark):
    # Made-up rows: one page on many distinct rows spread over several partitions.
    rows = [("hot", [f"x{i:04d}", f"y{i % 7}"][: 1 + i % 2]) for i in range(3000)]
    rows += [("a", ["b", "c"]), ("a", ["b"]), ("z", ["hot"]), ("hot", [])]
    df = spark.createDataFrame(rows, "page string, links array<string>").repartition(7)
    expected = []
    for page in sorted({p for p, _ in rows}):
        lists = sorted({tuple(l) for p, l in rows if p == page})
        flat = [x for links in lists for x in links]
        expected += [(page, i, d) for i, d in enumerate(flat)]
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = g.edges_with_positions(g.distinct_rows(df)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_carries_from_boundaries():
    # Partitions: [a a | a b | b | b c] with totals per boundary page.
    bounds = [(0, 0, "a", 5), (1, 0, "a", 2), (1, 1, "b", 3), (2, 0, "b", 4),
              (3, 0, "b", 1), (3, 1, "c", 6)]
    assert g.carries_from_boundaries(bounds) == {0: 0, 1: 5, 2: 3, 3: 7}


def test_four_steps_then_six_equal_ten(spark, golden):
    rows = g.distinct_rows(golden)
    pages, links = rows.select("page"), g.link_occurrences(rows)
    ten, _ = pr.pagerank(pages, links, iterations=10)
    four, _ = pr.pagerank(pages, links, iterations=4)
    resumed, _ = pr.pagerank(pages, links, iterations=6, initial=four)
    a = {r.page: r.rank for r in ten.collect()}
    b = {r.page: r.rank for r in resumed.collect()}
    assert a.keys() == b.keys()
    for page in a:
        assert b[page] == pytest.approx(a[page], rel=1e-12)


def test_until_converged_parameters(spark, small):
    loose = plans.pagerank_until_converged(spark, small, tolerance=1e-3, max_steps=50)
    steps = loose.select("steps").first()[0]
    assert 1 <= steps < 50
    capped = plans.pagerank_until_converged(spark, small, tolerance=0.0, max_steps=3)
    assert capped.select("steps").first()[0] == 3
    expected = brute_force(small, steps=3)
    got = {r.page: r.rank for r in capped.collect()}
    assert max(abs(got[p] - expected[p]) for p in expected) < 1e-12
