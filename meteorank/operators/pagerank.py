"""PageRank over link graphs held as DataFrames.

One step, with damping ``d``, node count ``N`` and dangling mass ``D`` (the total
rank on nodes without outgoing links), sets

    rank'(v) = (1 - d) / N + d * (in(v) + D / N)

where ``in(v)`` sums ``rank(u) / outdeg(u)`` over every link occurrence u -> v.
Variants: ``dangling='retain'`` lets a node without links keep its own rank in
place of ``D / N``; ``dangling='drop'`` loses it (with ``d = 1`` this is plain
propagation).

Execution plan, built for graphs far larger than memory:

* The static graph is prepared once: repeated links collapse into one edge with a
  multiplicity, and edges are hash-partitioned by their source key
  ``struct(src, chunk)``, sorted within partitions and written to the checkpoint
  folder.  Steps never shuffle, sort or broadcast edges again.  The partition
  count is sized from the measured number of edges.
* Steps are planned with adaptive execution switched off for their duration:
  adaptive plans do not report the partitioning of checkpointed data, which would
  force a reshuffle of the ranks in every step.  The layouts above are chosen so
  that the static plan is the one we want, including for skewed keys.
* A source with very many links is split into chunks of at most ``chunk_size``
  edges (salting), so no single join task receives a hot page's whole list.
  Only such a page's rank row is replicated, once per chunk.
* Ranks and edges share one partitioning key, so a normal source's rank meets its
  edges without moving; only a hot source's extra chunk rows are exchanged.  Each
  step then has one real shuffle: contributions, pre-summed per task (popular
  targets cost one partial row per task), go to their target's partition, where
  the ranks already lie.  The new ranks are checkpointed reliably, which cuts the
  lineage and survives executor loss.
* Scalars (``N``, ``D`` and the convergence figures) are the only values brought
  to the driver; a step's figures are observed while the step is written, so they
  cost no extra pass.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meteorank.session import work_dir

DAMPING = 0.85
REDISTRIBUTE = "redistribute"
RETAIN = "retain"
DROP = "drop"
DEFAULT_CHUNK_SIZE = 100_000
# Distinct edges per partition in the iteration layout (about 100 MB of edge rows).
EDGES_PER_PARTITION = 2_000_000


@dataclass
class RankGraph:
    """A graph prepared for iteration.

    ``nodes``: ``(page, key, is_page, out_degree, n_chunks)``, partitioned by ``key``.
    ``edges``: ``(skey, dkey, mult)``, partitioned by the source key ``skey``.
    """

    nodes: DataFrame
    edges: DataFrame
    n_nodes: int
    n_pages: int
    partitions: int
    has_hot_sources: bool = True
    n_dangling: int = 0
    n_dangling_pages: int = 0


def partition_count(spark: SparkSession, n_edges: int) -> int:
    """Partitions of the iteration layout: one per core at least, and enough that no
    partition holds more than ``EDGES_PER_PARTITION`` distinct edges."""
    return max(spark.sparkContext.defaultParallelism, -(-n_edges // EDGES_PER_PARTITION))


ADAPTIVE = "spark.sql.adaptive.enabled"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


_STATIC_LOCK = threading.Lock()
_STATIC_USERS: dict[int, tuple[int, dict[str, str]]] = {}


@contextmanager
def static_plans(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Plan queries without adaptive execution inside the block, and with ``partitions``
    shuffle partitions when given, so checkpointed layouts are joined where they lie.

    Nested or concurrent blocks on one session share the settings of the first; the
    original ones come back when the last of them ends.
    """
    key = id(spark)
    with _STATIC_LOCK:
        users, previous = _STATIC_USERS.get(key, (0, {}))
        if users == 0:
            previous = {name: spark.conf.get(name) for name in (ADAPTIVE, SHUFFLE_PARTITIONS)}
            spark.conf.set(ADAPTIVE, "false")
            if partitions:
                spark.conf.set(SHUFFLE_PARTITIONS, str(partitions))
        _STATIC_USERS[key] = (users + 1, previous)
    try:
        yield
    finally:
        with _STATIC_LOCK:
            users, previous = _STATIC_USERS[key]
            if users == 1:
                for name, value in previous.items():
                    spark.conf.set(name, value)
                del _STATIC_USERS[key]
            else:
                _STATIC_USERS[key] = (users - 1, previous)


def node_key(name, chunk=None, name_type: str = "string"):
    """The join key of a node, or of one chunk of a hot source: ``struct(name, chunk)``.

    Ranks are keyed by ``(page, 0)``, a normal source's edges by ``(src, 0)`` and a
    hot source's edges by ``(src, chunk)``.  So a normal node's rank row already lies
    in the partition of its edges, and only a hot source's extra chunk rows move.
    """
    chunk = F.lit(0).cast("long") if chunk is None else chunk.cast("long")
    # One explicit type, so keys built in different places compare without casts.
    return F.struct(name.alias("name"), chunk.alias("chunk")).cast(
        f"struct<name:{name_type},chunk:bigint>")


def prepare_graph(pages: DataFrame, links: DataFrame,
                  chunk_size: int = DEFAULT_CHUNK_SIZE,
                  partitions: int | None = None) -> RankGraph:
    """Build the iteration-ready graph from page names and link occurrences.

    ``pages``: ``(page)``, names with a record of their own (repeats allowed).
    ``links``: ``(src, dst)``, one row per link occurrence.  Every ``src`` and
    ``dst`` becomes a node; names that are not in ``pages`` are missing pages.
    Numbers in place of names make the steps move less.
    """
    spark = pages.sparkSession
    kind = pages.schema["page"].dataType.simpleString()
    work_dir(spark)

    edge_mult = links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    degree = (edge_mult.groupBy("src")
              .agg(F.sum("mult").alias("out_degree"))
              .withColumn("n_chunks",
                          F.greatest(F.lit(1).cast("long"),
                                     F.ceil(F.col("out_degree") / F.lit(chunk_size)))))
    # The one-time join of edges with their source's degree runs adaptively, so a
    # source holding a large share of all links is split across tasks.  Everything
    # else is derived from this one written table, so ``links`` is evaluated once.
    edge_count = Observation(f"pagerank-edges-{uuid.uuid4().hex}")
    chunked = (edge_mult.join(degree, "src")
               .select("src",
                       F.pmod(F.xxhash64("dst"), F.col("n_chunks")).alias("chunk"),
                       "dst", "mult", "out_degree", "n_chunks")
               .observe(edge_count, F.count(F.lit(1)).alias("edges"))
               .checkpoint(eager=True))
    # Steps run with a fixed partition count, so it is sized here from the measured
    # number of distinct edges rather than left to the session default.
    n_edges = int(edge_count.get.get("edges") or 0)
    p = partitions or partition_count(spark, n_edges)
    degree = chunked.groupBy("src").agg(F.max("out_degree").alias("out_degree"),
                                        F.max("n_chunks").alias("n_chunks"))
    names = (pages.select("page", F.lit(1).alias("is_page"))
             .unionByName(chunked.select(F.col("src").alias("page"), F.lit(0).alias("is_page")))
             .unionByName(chunked.select(F.col("dst").alias("page"), F.lit(0).alias("is_page")))
             .groupBy("page").agg((F.max("is_page") == 1).alias("is_page")))
    totals = Observation(f"pagerank-graph-{uuid.uuid4().hex}")
    with static_plans(spark, p):
        nodes = (names.join(degree, names.page == degree.src, "left")
                 .select("page", node_key(F.col("page"), name_type=kind).alias("key"), "is_page",
                         F.coalesce("out_degree", F.lit(0).cast("long")).alias("out_degree"),
                         F.coalesce("n_chunks", F.lit(1).cast("long")).alias("n_chunks"))
                 .repartition(p, "key")
                 .sortWithinPartitions("key")
                 .observe(totals, F.count(F.lit(1)).alias("n"), F.count_if("is_page").alias("p"),
                          F.max("n_chunks").alias("chunks"),
                          F.count_if(F.col("out_degree") == 0).alias("dangling"),
                          F.count_if((F.col("out_degree") == 0) & F.col("is_page"))
                          .alias("dangling_pages"))
                 .checkpoint(eager=True))
        edges = (chunked.select(node_key(F.col("src"), F.col("chunk"), kind).alias("skey"),
                                node_key(F.col("dst"), name_type=kind).alias("dkey"), "mult")
                 .repartition(p, "skey")
                 .sortWithinPartitions("skey")
                 .checkpoint(eager=True))

    counts = totals.get
    return RankGraph(nodes, edges, int(counts.get("n") or 0), int(counts.get("p") or 0), p,
                     bool((counts.get("chunks") or 1) > 1), int(counts.get("dangling") or 0),
                     int(counts.get("dangling_pages") or 0))


def initial_ranks(graph: RankGraph, count_missing: bool = True) -> DataFrame:
    """Start ranks: ``1/N`` for every node, or with ``count_missing=False`` ``1/P`` for
    pages and 0 for missing pages."""
    if count_missing:
        rank = F.lit(1.0 / graph.n_nodes) if graph.n_nodes else F.lit(0.0)
    else:
        rank = (F.when(F.col("is_page"), F.lit(1.0 / graph.n_pages)).otherwise(F.lit(0.0))
                if graph.n_pages else F.lit(0.0))
    return graph.nodes.select("page", "key", rank.alias("rank"), "out_degree", "n_chunks")


def ranks_with_structure(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """Attach degree and chunk counts to externally supplied ``(page, rank)`` rows.

    Nodes without a supplied rank start at 0.
    """
    r = ranks.select(node_key(F.col("page")).alias("r_key"), F.col("rank").alias("r_rank"))
    return (graph.nodes.join(r, graph.nodes.key == r.r_key, "left")
            .select("page", "key", F.coalesce("r_rank", F.lit(0.0)).alias("rank"),
                    "out_degree", "n_chunks"))


def incoming(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """``(dkey, incoming)``: rank flowing into each node that receives any."""
    share = (F.col("rank") / F.col("out_degree")).alias("share")
    # Normal sources send from where their rank row lies; only the chunk rows of hot
    # sources are exchanged.  The union keeps the edges' partitioning.
    normal = (ranks.where((F.col("out_degree") > 0) & (F.col("n_chunks") == 1))
              .select(F.col("key").alias("skey"), share))
    senders = normal
    if graph.has_hot_sources:
        kind = ranks.schema["page"].dataType.simpleString()
        hot = (ranks.where(F.col("n_chunks") > 1)
               .select("page", share,
                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_chunks") - 1))
                       .alias("chunk"))
               .select(node_key(F.col("page"), F.col("chunk"), kind).alias("skey"), "share")
               .repartition(graph.partitions, "skey"))
        senders = normal.unionByName(hot)
    # A merge join keeps the edges where they lie; broadcasting them would resend the
    # largest table in every step.
    return (graph.edges.hint("merge").join(senders, "skey")
            .groupBy("dkey")
            .agg(F.sum(F.col("share") * F.col("mult")).alias("incoming")))


def dangling_mass(ranks: DataFrame) -> float:
    row = ranks.agg(F.sum(F.when(F.col("out_degree") == 0, F.col("rank")))).first()
    return float(row[0] or 0.0)


def step(graph: RankGraph, ranks: DataFrame, damping: float = DAMPING,
         dangling: str = REDISTRIBUTE, mass: float | None = None,
         n: int | None = None) -> DataFrame:
    """One PageRank step.  ``ranks`` has ``(page, key, rank, out_degree, n_chunks)``.

    The result keeps those columns plus ``prev_rank``; it is partitioned like the
    input ranks, so the join below needs no exchange on the ranks side.
    """
    n = n if n is not None else graph.n_nodes
    flow = incoming(graph, ranks)
    inflow = F.coalesce(F.col("incoming"), F.lit(0.0))
    base = F.lit((1.0 - damping) / n) if n else F.lit(0.0)
    if dangling == REDISTRIBUTE:
        if mass is None:
            mass = dangling_mass(ranks)
        extra = F.lit(mass / n if n else 0.0)
    elif dangling == RETAIN:
        extra = F.when(F.col("out_degree") == 0, F.col("rank")).otherwise(F.lit(0.0))
    elif dangling == DROP:
        extra = F.lit(0.0)
    else:
        raise ValueError(f"unknown dangling mode {dangling!r}")
    joined = ranks.join(flow, ranks.key == flow.dkey, "left")
    return joined.select("page", "key", (base + F.lit(damping) * (inflow + extra)).alias("rank"),
                         "out_degree", "n_chunks", F.col("rank").alias("prev_rank"))


@dataclass
class StepReport:
    iteration: int
    l1_delta: float
    max_delta: float
    total_rank: float
    dangling_mass: float


def _observed_step(ranks: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach the step's report figures, computed while the step is written."""
    observation = Observation(f"pagerank-step-{uuid.uuid4().hex}")
    delta = F.abs(F.col("rank") - F.col("prev_rank"))
    observed = ranks.observe(
        observation,
        F.sum(delta).alias("l1"), F.max(delta).alias("mx"), F.sum("rank").alias("total"),
        F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))).alias("mass"))
    return observed, observation


def _report(iteration: int, observation: Observation) -> StepReport:
    row = observation.get
    value = lambda key: float(row.get(key) or 0.0)
    return StepReport(iteration, value("l1"), value("mx"), value("total"), value("mass"))


def iterate(graph: RankGraph, ranks: DataFrame, iterations: int = 10,
            damping: float = DAMPING, dangling: str = REDISTRIBUTE,
            n: int | None = None, first_iteration: int = 1,
            until_l1: float | None = None, mass: float | None = None,
            on_step: Callable[[int, DataFrame], None] | None = None
            ) -> tuple[DataFrame, list[StepReport]]:
    """Run up to ``iterations`` steps; stop early only when ``until_l1`` is given and
    the L1 change of a step is at most that.

    Every step's ranks are checkpointed before the next begins, and ``on_step`` (for
    example a snapshot writer) sees each step's ranks.  ``mass``, the dangling mass
    of ``ranks``, is computed when not given.
    """
    reports: list[StepReport] = []
    spark = ranks.sparkSession
    with static_plans(spark, graph.partitions):
        if dangling == REDISTRIBUTE and mass is None:
            mass = dangling_mass(ranks)
        for i in range(first_iteration, first_iteration + iterations):
            observed, observation = _observed_step(step(graph, ranks, damping, dangling, mass, n))
            ranks = observed.checkpoint(eager=True)
            report = _report(i, observation)
            reports.append(report)
            mass = report.dangling_mass
            if on_step is not None:
                on_step(i, ranks)
            if until_l1 is not None and report.l1_delta <= until_l1:
                break
    return ranks, reports


def pagerank(pages: DataFrame, links: DataFrame, iterations: int = 10,
             damping: float = DAMPING, dangling: str = REDISTRIBUTE,
             count_missing: bool = True, until_l1: float | None = None,
             chunk_size: int = DEFAULT_CHUNK_SIZE, initial: DataFrame | None = None
             ) -> tuple[DataFrame, list[StepReport]]:
    """PageRank from page names and link occurrences; returns ``(page, rank)`` and the
    per-step reports.  An empty graph gives no rows.

    ``initial``, optional ``(page, rank)`` rows such as a saved snapshot, replaces the
    uniform start; nodes it does not list start at 0.
    """
    graph = prepare_graph(pages, links, chunk_size)
    if graph.n_nodes == 0:
        return graph.nodes.select("page", F.lit(0.0).alias("rank")), []
    n = graph.n_nodes if count_missing else graph.n_pages
    if initial is not None:
        ranks, start_mass = ranks_with_structure(graph, initial), None
    else:
        ranks = initial_ranks(graph, count_missing)
        # Uniform start: the dangling mass is the share of dangling nodes (or pages).
        start_mass = ((graph.n_dangling / graph.n_nodes) if count_missing
                      else (graph.n_dangling_pages / graph.n_pages if graph.n_pages else 0.0))
    final, reports = iterate(graph, ranks, iterations, damping, dangling, n, until_l1=until_l1,
                             mass=start_mass)
    return final.select("page", "rank"), reports


def single_step(rows: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One damped step over saved ``(page, rank, links)`` rows, without preparing the graph
    for more of them.

    What flows into each node is summed and written once; the number of nodes and the
    dangling rank are observed meanwhile.
    """
    work_dir(rows.sparkSession)
    nothing = F.lit(0.0)
    own = rows.select("page", nothing.alias("contribution"),
                      F.when(F.size("links") == 0, F.col("rank")).otherwise(nothing).alias("dangling"))
    flow = rank_contributions(rows).select(F.col("dst").alias("page"), "contribution",
                                           nothing.alias("dangling"))
    totals = Observation()
    incoming = (own.union(flow).groupBy("page")
                .agg(F.sum("contribution").alias("incoming"), F.sum("dangling").alias("dangling"))
                .observe(totals, F.count(F.lit(1)).alias("n"), F.sum("dangling").alias("mass"))
                .checkpoint())
    n = totals.get.get("n") or 1
    even = F.lit((1 - damping) / n + damping * (totals.get.get("mass") or 0.0) / n)
    return incoming.select("page", (even + damping * F.col("incoming")).alias("rank"))


def rank_contributions(rows: DataFrame) -> DataFrame:
    """``(src, dst, contribution)`` per link: the source's rank over its list length."""
    return (rows.where(F.size("links") > 0)
            .select(F.col("page").alias("src"), F.explode("links").alias("dst"),
                    (F.col("rank") / F.size("links")).alias("contribution")))


def snapshot_nodes(rows: DataFrame) -> DataFrame:
    """Nodes of one saved iteration: ``(page, rank, links)`` rows plus link targets
    without a row, which hold rank 0 and no links."""
    targets = rows.select(F.explode("links").alias("page")).distinct()
    missing = targets.join(rows.select("page"), "page", "left_anti")
    return rows.select("page", "rank", "links").unionByName(
        missing.select("page", F.lit(0.0).alias("rank"),
                       F.array().cast("array<string>").alias("links")))


def graph_from_snapshot(rows: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE
                        ) -> tuple[RankGraph, DataFrame]:
    """Prepare the graph of one saved iteration and its saved ranks."""
    pages = rows.select("page")
    links = rows.select(F.col("page").alias("src"), F.explode("links").alias("dst"))
    graph = prepare_graph(pages, links, chunk_size)
    return graph, ranks_with_structure(graph, rows.select("page", "rank"))
