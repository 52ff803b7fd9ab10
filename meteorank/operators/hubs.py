"""Hub and authority scores: good lists of links, and good targets of such lists.

A step sets every node's authority to the sum of the hub scores of the pages that link to
it, then its hub score to the sum of the new authorities it links to.  The graph is laid out
twice for this, once by source and once by target, as for PageRank: links stay where they
lie, and only sums already added up per task move, under numbers instead of names.  A page with very many links, or a node
that very many pages link to, is split into chunks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meteorank.operators import pagerank as pr
from meteorank.operators.paths import numbered


def _sent(graph: pr.RankGraph, scores: DataFrame) -> DataFrame:
    """``(dkey, incoming)``: the whole score of every source, summed per target."""
    # Shares are scores divided by the out-degree; here each link carries all of it.
    whole = scores.withColumn("out_degree", F.least("out_degree", F.lit(1).cast("long")))
    return pr.incoming(graph, whole)


def _received(graph: pr.RankGraph, sums: DataFrame) -> DataFrame:
    """The sums as scores of all nodes of ``graph``, 0 where nothing arrived."""
    return (graph.nodes.join(sums, graph.nodes.key == sums.dkey, "left")
            .select("page", "key", F.coalesce("incoming", F.lit(0.0)).alias("rank"),
                    "out_degree", "n_chunks"))


def _written(scores: DataFrame) -> tuple[DataFrame, float]:
    """The scores, written and divided by their total, which is summed on the way."""
    total = Observation(f"hub-scores-{uuid.uuid4().hex}")
    written = scores.observe(total, F.sum("rank").alias("total")).checkpoint()
    return written, float(total.get.get("total") or 0.0) or 1.0


def hubs_and_authorities(adjacency: DataFrame, steps: int = 10,
                         chunk_size: int = pr.DEFAULT_CHUNK_SIZE) -> DataFrame:
    """``(page, hub, authority)`` per node after ``steps`` steps from equal hub scores.

    Repeated links count once.  Each column adds up to 1, or is 0 throughout in a graph
    without links.
    """
    names, links = numbered(adjacency)
    links = links.checkpoint()
    nodes = names.select(F.col("id").alias("page"))
    by_source = pr.prepare_graph(nodes, links, chunk_size)
    by_target = pr.prepare_graph(nodes, links.select(F.col("dst").alias("src"), F.col("src").alias("dst")),
                                 chunk_size, by_source.partitions)
    hubs = by_source.nodes.withColumn("rank", F.lit(1.0))
    with pr.static_plans(adjacency.sparkSession, by_source.partitions):
        for step in range(steps):
            authorities = _received(by_target, _sent(by_source, hubs))
            if step == steps - 1:
                authorities, authority_total = _written(authorities)
            # Only the last authorities are needed themselves; their scale never matters.
            hubs, hub_total = _written(_received(by_source, _sent(by_target, authorities)))
            hubs = hubs.withColumn("rank", F.col("rank") / hub_total)
        scores = (hubs.select("key", F.col("page").alias("id"), F.col("rank").alias("hub"))
                  .join(authorities.select("key", (F.col("rank") / authority_total).alias("authority")), "key"))
        return names.join(scores, "id").select("page", "hub", "authority")
