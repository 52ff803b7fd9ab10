"""Named link-graph and ranking queries over a folder of stored tables.

Queries on ``adjacency`` build the graph from distinct rows (null lists are
empty).  Queries on ``rank_snapshots`` use the greatest saved iteration, whose
number is read first so that the filter on it reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteorank import tables
from meteorank.operators import approximate
from meteorank.operators import graph as g
from meteorank.operators import hubs, neighbours
from meteorank.operators import pagerank as pr
from meteorank.operators import paths, ranking
from meteorank.session import new_work_path
from meteorank.plans import rank_jobs
from meteorank.sources import graph_text, reports


def _adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.ADJACENCY, ["page", "links"])


def _snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.RANK_SNAPSHOTS)


def latest_snapshot(spark: SparkSession, folder: str) -> tuple[int | None, DataFrame]:
    """The greatest saved iteration and its ``(page, rank, links)`` rows."""
    rows = _snapshot_rows(spark, folder)
    latest = rows.agg(F.max("iteration")).first()[0]
    if latest is None:
        return None, rows.select("page", "rank", "links").limit(0)
    return latest, rows.where(F.col("iteration") == F.lit(latest)).select("page", "rank", "links")


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return g.graph_nodes(_adjacency(spark, folder))


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    return g.edges_with_positions(g.distinct_rows(_adjacency(spark, folder)))


def missing_pages(spark: SparkSession, folder: str) -> DataFrame:
    return g.missing_pages(_adjacency(spark, folder))


def wanted_pages(spark: SparkSession, folder: str) -> DataFrame:
    return g.wanted_pages(_adjacency(spark, folder))


def graph_counts(spark: SparkSession, folder: str) -> DataFrame:
    return g.graph_counts(_adjacency(spark, folder))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return g.degree_distribution(_adjacency(spark, folder))


def top_inlinked_pages(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return g.top_inlinked_pages(_adjacency(spark, folder), k)


def sample_adjacency(spark: SparkSession, folder: str, fraction: float = 0.01,
                     seed: int = 0) -> DataFrame:
    """About ``fraction`` of the page names with all their rows; same seed, same sample."""
    return g.sample_pages(_adjacency(spark, folder), fraction=fraction, seed=seed)


def initial_ranks(spark: SparkSession, folder: str, count_missing: bool = True) -> DataFrame:
    """Every node of the stored graph at ``1/N``; with ``count_missing=False`` pages get
    one over the number of pages and missing pages 0."""
    stats = g.node_stats(_adjacency(spark, folder))
    counts = stats.agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(~F.col("is_missing")).alias("p")).first()
    n = counts["n"] if count_missing else counts["p"]
    share = F.lit(1.0 / n if n else 0.0)
    rank = share if count_missing else F.when(F.col("is_missing"), F.lit(0.0)).otherwise(share)
    return stats.select("page", rank.alias("rank"))


def _adjacency_graph(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Page names straight from the scan (repeats are harmless) and the link
    occurrences of the distinct rows."""
    adjacency = _adjacency(spark, folder)
    return adjacency.select("page"), g.link_occurrences(g.distinct_rows(adjacency))


def pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Ten damped steps; dangling rank spread evenly; missing pages are nodes."""
    pages, links = _adjacency_graph(spark, folder)
    ranks, _ = pr.pagerank(pages, links, iterations=10)
    return ranks


def pagerank_retain_dangling(spark: SparkSession, folder: str) -> DataFrame:
    """Ten damped steps in which nodes without links keep their own rank."""
    pages, links = _adjacency_graph(spark, folder)
    ranks, _ = pr.pagerank(pages, links, iterations=10, dangling=pr.RETAIN)
    return ranks


def pagerank_undamped(spark: SparkSession, folder: str) -> DataFrame:
    """Ten steps of plain propagation from ``1/P`` on pages; rank at dead ends is lost."""
    pages, links = _adjacency_graph(spark, folder)
    ranks, _ = pr.pagerank(pages, links, iterations=10, damping=1.0, dangling=pr.DROP,
                           count_missing=False)
    return ranks


def pagerank_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """Per step: L1 and largest rank change, and the total rank."""
    pages, links = _adjacency_graph(spark, folder)
    _, reports = pr.pagerank(pages, links, iterations=10)
    rows = [(r.iteration, r.l1_delta, r.max_delta, r.total_rank) for r in reports]
    return spark.createDataFrame(
        rows, "iteration int, l1_delta double, max_delta double, total_rank double")


def pagerank_until_converged(spark: SparkSession, folder: str, tolerance: float = 1e-10,
                             max_steps: int = 200) -> DataFrame:
    """Damped PageRank until one step moves ranks by at most ``tolerance`` in L1, or
    ``max_steps`` steps have run."""
    pages, links = _adjacency_graph(spark, folder)
    ranks, reports = pr.pagerank(pages, links, iterations=max_steps, until_l1=tolerance)
    return ranks.withColumn("steps", F.lit(len(reports)).cast("int"))


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    _, rows = latest_snapshot(spark, folder)
    return pr.rank_contributions(rows)


def incoming_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank flowing into every node of the latest snapshot, 0 where none does."""
    _, rows = latest_snapshot(spark, folder)
    flow = pr.rank_contributions(rows).select(F.col("dst").alias("page"), "contribution")
    nothing = rows.select("page", F.lit(0.0).alias("contribution"))
    return flow.union(nothing).groupBy("page").agg(F.sum("contribution").alias("incoming"))


def pagerank_step(spark: SparkSession, folder: str) -> DataFrame:
    """One damped step applied to the latest saved ranks as they are."""
    _, rows = latest_snapshot(spark, folder)
    return pr.single_step(rows)


def dangling_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved iteration: rank held by nodes without links, and that over the node count."""
    rows = _snapshot_rows(spark, folder)
    own = rows.select("iteration", "page", F.lit(1).alias("has_row"),
                      F.when(F.size("links") == 0, F.col("rank")).alias("dangling_rank"))
    targets = rows.select("iteration", F.explode("links").alias("page"),
                          F.lit(0).alias("has_row"), F.lit(None).cast("double").alias("dangling_rank"))
    per_node = (own.unionByName(targets).groupBy("iteration", "page")
                .agg(F.sum("dangling_rank").alias("dangling_rank")))
    return (per_node.groupBy("iteration")
            .agg(F.coalesce(F.sum("dangling_rank"), F.lit(0.0)).alias("mass"),
                 F.count(F.lit(1)).alias("n_nodes"))
            .select("iteration", "mass", (F.col("mass") / F.col("n_nodes")).alias("share")))


def top_k_pages(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    _, rows = latest_snapshot(spark, folder)
    return ranking.top_k_pages(rows, k)


def top_k_distinct_ranks(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    _, rows = latest_snapshot(spark, folder)
    return ranking.top_k_distinct_ranks(rows, k)


def adjacency_text_io(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored adjacency as text into the work folder and read it back."""
    path = new_work_path(spark, "adjacency-text")
    graph_text.write_adjacency_text(_adjacency(spark, folder), path)
    return graph_text.read_adjacency_text(spark, path)


def rank_snapshot_io(spark: SparkSession, folder: str) -> DataFrame:
    """Write every saved iteration as snapshot text, one folder each, and read the
    greatest back."""
    root = new_work_path(spark, "rank-snapshots")
    graph_text.write_snapshots(_snapshot_rows(spark, folder), root)
    return graph_text.read_snapshot(spark, root)


def top_ranks_sink(spark: SparkSession, folder: str, layout: str = reports.SPACE) -> DataFrame:
    """The top 100 of the latest saved ranks written as one text file and read back."""
    _, rows = latest_snapshot(spark, folder)
    path = new_work_path(spark, "top-ranks")
    reports.write_top_ranks(ranking.top_k_pages(rows, 100), path, layout)
    return reports.read_top_ranks(spark, path, layout)


def pagerank_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ten damped steps over the stored graph, a snapshot folder written after each."""
    root = new_work_path(spark, "pagerank-snapshots")
    return rank_jobs.pagerank_snapshot_job(_adjacency(spark, folder), root, 10)


def pagerank_resume_job(spark: SparkSession, folder: str) -> DataFrame:
    """Finish a stopped run from the latest stored snapshot up to step ten."""
    latest, rows = latest_snapshot(spark, folder)
    root = new_work_path(spark, "pagerank-resume")
    return rank_jobs.pagerank_resume_job(rows, latest or 0, root, 10)


def approx_top_inlinked_pages(spark: SparkSession, folder: str) -> DataFrame:
    """About the 100 most linked-to nodes from bounded per-task summaries."""
    return approximate.top_inlinked_estimate(_adjacency(spark, folder), 100)


def approx_graph_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated page, missing-page, node and dangling-node counts."""
    return approximate.graph_counts_estimate(_adjacency(spark, folder))


def rank_changes(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The nodes whose saved rank moved most between the two latest saved iterations."""
    rows = _snapshot_rows(spark, folder)
    latest = [r[0] for r in rows.select("iteration").distinct()
              .orderBy(F.col("iteration").desc()).limit(2).collect()]
    if len(latest) < 2:
        return ranking.rank_changes(rows.select("page", "rank").limit(0),
                                    rows.select("page", "rank").limit(0), k)
    pick = lambda i: rows.where(F.col("iteration") == F.lit(i)).select("page", "rank")
    return ranking.rank_changes(pick(latest[1]), pick(latest[0]), k)


def click_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks from the most linked page to every node, null where no path leads."""
    return paths.click_distances(_adjacency(spark, folder))


def mutually_reachable_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nodes that reach each other by following links."""
    return paths.mutually_reachable(_adjacency(spark, folder))


def hubs_and_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Every node's score as a list of links and as a target of such lists."""
    return hubs.hubs_and_authorities(_adjacency(spark, folder))


def link_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Per node, how many pairs of its neighbours are linked to each other."""
    return neighbours.link_triangles(_adjacency(spark, folder))


def related_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nodes that share most of each node's linking pages."""
    return neighbours.related_pages(_adjacency(spark, folder))


# Expected-result SQL (DuckDB dialect) stating what the queries above return, over views
# named after the stored tables.  Tests run it on the same tables and compare.

_DISTINCT_ROWS = """
  SELECT DISTINCT page, coalesce(links, []::VARCHAR[]) AS links FROM adjacency
"""

_NODES = f"""
  WITH d AS ({_DISTINCT_ROWS}),
  p AS (SELECT page, CAST(sum(len(links)) AS BIGINT) AS out_degree FROM d GROUP BY page),
  t AS (SELECT dst AS page, count(*) AS in_degree
        FROM (SELECT unnest(links) AS dst FROM d) e GROUP BY dst)
  SELECT coalesce(p.page, t.page) AS page, p.page IS NULL AS is_missing,
         coalesce(p.out_degree, 0) AS out_degree, CAST(coalesce(t.in_degree, 0) AS BIGINT) AS in_degree
  FROM p FULL OUTER JOIN t ON p.page = t.page
"""

GRAPH_NODES_SQL = f"SELECT page, is_missing, out_degree FROM ({_NODES}) n"

MISSING_PAGES_SQL = f"SELECT page FROM ({_NODES}) n WHERE is_missing"

GRAPH_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE NOT is_missing) AS n_pages,
       count(*) FILTER (WHERE is_missing) AS n_missing,
       count(*) AS n_nodes,
       count(*) FILTER (WHERE out_degree = 0) AS n_dangling
FROM ({_NODES}) n
"""

DEGREE_DISTRIBUTION_SQL = f"""
SELECT 'out' AS kind, out_degree AS degree, count(*) AS n_nodes FROM ({_NODES}) n GROUP BY out_degree
UNION ALL
SELECT 'in' AS kind, in_degree AS degree, count(*) AS n_nodes FROM ({_NODES}) n GROUP BY in_degree
"""

TOP_INLINKED_PAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, page) AS INTEGER) AS position,
       page, in_degree AS n_inlinks
FROM ({_NODES}) n ORDER BY in_degree DESC, page LIMIT 100
"""

WANTED_PAGES_SQL = f"""
WITH d AS ({_DISTINCT_ROWS}),
e AS (SELECT page AS src, unnest(links) AS dst FROM d)
SELECT dst AS page, count(*) AS n_links, count(DISTINCT src) AS n_sources
FROM e WHERE dst NOT IN (SELECT page FROM d) GROUP BY dst
"""

GRAPH_EDGES_SQL = f"""
WITH d AS ({_DISTINCT_ROWS}),
o AS (SELECT page, links,
             coalesce(sum(len(links)) OVER (PARTITION BY page ORDER BY links
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS base
      FROM d WHERE len(links) > 0),
x AS (SELECT page, links, base, unnest(range(len(links))) AS i FROM o)
SELECT page AS src, CAST(base + i AS INTEGER) AS pos, links[i + 1] AS dst FROM x
"""

INITIAL_RANKS_SQL = f"""
SELECT page, 1.0 / (SELECT count(*) FROM ({_NODES}) m) AS rank FROM ({_NODES}) n
"""

_LATEST = """
  SELECT page, rank, links FROM rank_snapshots
  WHERE iteration = (SELECT max(iteration) FROM rank_snapshots)
"""

RANK_CONTRIBUTIONS_SQL = f"""
SELECT page AS src, unnest(links) AS dst, rank / len(links) AS contribution
FROM ({_LATEST}) r WHERE len(links) > 0
"""

INCOMING_RANK_SQL = f"""
WITH r AS ({_LATEST}),
nodes AS (SELECT page FROM r UNION SELECT unnest(links) FROM r),
c AS ({RANK_CONTRIBUTIONS_SQL})
SELECT nodes.page, coalesce(sum(c.contribution), 0.0) AS incoming
FROM nodes LEFT JOIN c ON nodes.page = c.dst GROUP BY nodes.page
"""

DANGLING_MASS_SQL = """
WITH nodes AS (
  SELECT iteration, page FROM rank_snapshots
  UNION SELECT iteration, unnest(links) FROM rank_snapshots),
n AS (SELECT iteration, count(*) AS n_nodes FROM nodes GROUP BY iteration),
m AS (SELECT iteration, coalesce(sum(rank) FILTER (WHERE len(links) = 0), 0.0) AS mass
      FROM rank_snapshots GROUP BY iteration)
SELECT m.iteration, m.mass, m.mass / n.n_nodes AS share FROM m JOIN n USING (iteration)
"""

TOP_K_PAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rank DESC, page) AS INTEGER) AS position, page, rank
FROM ({_LATEST}) r ORDER BY rank DESC, page LIMIT 100
"""

TOP_K_DISTINCT_RANKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rank DESC) AS INTEGER) AS position, rank, page
FROM (SELECT rank, max(page) AS page FROM ({_LATEST}) r GROUP BY rank) g
ORDER BY rank DESC LIMIT 100
"""

ADJACENCY_TEXT_IO_SQL = "SELECT page, coalesce(links, []::VARCHAR[]) AS links FROM adjacency"

RANK_SNAPSHOT_IO_SQL = _LATEST

RANK_CHANGES_SQL = """
WITH it AS (SELECT DISTINCT iteration FROM rank_snapshots ORDER BY iteration DESC LIMIT 2),
b AS (SELECT page, rank FROM rank_snapshots WHERE iteration = (SELECT min(iteration) FROM it)),
a AS (SELECT page, rank FROM rank_snapshots WHERE iteration = (SELECT max(iteration) FROM it)),
j AS (SELECT coalesce(a.page, b.page) AS page, coalesce(b.rank, 0.0) AS rank_before,
             coalesce(a.rank, 0.0) AS rank_after
      FROM b FULL OUTER JOIN a ON a.page = b.page)
SELECT CAST(row_number() OVER (ORDER BY abs(rank_after - rank_before) DESC, page) AS INTEGER) AS position,
       page, rank_before, rank_after, rank_after - rank_before AS change
FROM j ORDER BY abs(rank_after - rank_before) DESC, page LIMIT 100
"""

LINK_TRIANGLES_SQL = f"""
WITH e AS (SELECT page AS src, unnest(links) AS dst FROM adjacency),
n AS (SELECT DISTINCT src AS a, dst AS b FROM (
        SELECT src, dst FROM e UNION ALL SELECT dst, src FROM e) x
      WHERE src <> dst AND src IS NOT NULL AND dst IS NOT NULL),
t AS (SELECT p.a AS page, count(*) AS n
      FROM n p JOIN n q ON p.a = q.a AND p.b < q.b JOIN n r ON r.a = p.b AND r.b = q.b GROUP BY p.a),
d AS (SELECT a AS page, count(*) AS n FROM n GROUP BY a)
SELECT v.page, coalesce(d.n, 0), coalesce(t.n, 0),
       CASE WHEN d.n > 1 THEN coalesce(t.n, 0) / (d.n * (d.n - 1) / 2.0) END
FROM (SELECT page FROM adjacency UNION SELECT dst FROM e WHERE dst IS NOT NULL) v
LEFT JOIN d USING (page) LEFT JOIN t USING (page)
"""

RELATED_PAGES_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM (SELECT page AS src, unnest(links) AS dst FROM adjacency) x
           WHERE dst IS NOT NULL),
d AS (SELECT dst, count(*) AS n FROM e GROUP BY dst),
p AS (SELECT a.dst AS page, b.dst AS related, count(*) AS n_shared
      FROM e a JOIN e b ON a.src = b.src AND a.dst <> b.dst GROUP BY a.dst, b.dst),
s AS (SELECT p.page, related, n_shared / (x.n + y.n - n_shared) AS similarity, n_shared
      FROM p JOIN d x ON x.dst = p.page JOIN d y ON y.dst = related)
SELECT page, CAST(row_number() OVER (
         PARTITION BY page ORDER BY similarity DESC, n_shared DESC, related) AS INTEGER) AS position,
       related, similarity, n_shared
FROM s QUALIFY position <= 10
"""
