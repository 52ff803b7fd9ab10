"""Approximate graph reports for fast sizing of very large link graphs.

Both use Spark's mergeable sketches: each task fills one of fixed size, so neither the
memory of a task nor what it sends grows with the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteorank.operators.graph import distinct_rows, empty_links, link_occurrences, with_positions

#: Counters kept for the most frequent names.  A count is off by at most about 3.5 link
#: occurrences in this many.
TRACKED_NAMES = 16384
#: Two to this power hashes are kept per set of names.
SKETCH_BITS = 20


def top_inlinked_estimate(adjacency: DataFrame, k: int = 100, tracked: int = TRACKED_NAMES) -> DataFrame:
    """About the ``k`` most linked-to nodes."""
    targets = link_occurrences(distinct_rows(adjacency)).select(F.col("dst").alias("name"))
    top = (targets.where("name IS NOT NULL")
           .agg(F.expr(f"approx_top_k(name, {k}, {tracked})").alias("top"))
           .select(F.explode("top").alias("entry"))
           .select(F.col("entry.item").alias("page"), F.col("entry.count").alias("n_inlinks")))
    order = [F.col("n_inlinks").desc(), F.col("page").asc()]
    return with_positions(top, *order).select("position", "page", "n_inlinks")


def graph_counts_estimate(adjacency: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """One row: estimated pages, missing pages, all nodes and dangling nodes.

    Names are sketched three times: all of them, those of pages, and those of pages with
    links.  Missing and dangling nodes are differences of these sets.  Repeated rows
    change none of them.
    """
    linked = F.size(F.coalesce("links", empty_links())) > 0
    pages = adjacency.select(F.col("page").alias("name"), F.col("page").alias("page"),
                             F.when(linked, F.col("page")).alias("linked"))
    nothing = F.lit(None).cast("string")
    targets = adjacency.select(F.explode("links").alias("name"), nothing.alias("page"),
                               nothing.alias("linked"))
    sketches = pages.union(targets).agg(*[
        F.expr(f"theta_sketch_agg({name}, {sketch_bits})").alias(name)
        for name in ("name", "page", "linked")])
    return sketches.selectExpr(
        "theta_sketch_estimate(page) AS n_pages",
        "theta_sketch_estimate(theta_difference(name, page)) AS n_missing",
        "theta_sketch_estimate(name) AS n_nodes",
        "theta_sketch_estimate(theta_difference(name, linked)) AS n_dangling")
