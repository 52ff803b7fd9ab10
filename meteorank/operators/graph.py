"""Link-graph tables derived from an adjacency list.

An adjacency list has one row per page with its ordered outgoing links.  Stored
lists may be null (no links), a page may occur on several rows, and rows may
repeat exactly.  The graph is defined over *distinct* rows: identical rows
count once, and a page on several different rows has the links of all of them.

Nodes are page names plus link targets that have no page row ("missing"
pages).  Most reports here come from one aggregation per name
(:func:`node_stats`), whose map-side partial step absorbs popular targets.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Executors may not have this package installed, so the functions that run there
# are shipped with the task by value rather than imported by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def partition_boundary_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For one range-sorted partition: the length totals of its first page
    (``which`` 0) and, if different, of its last page (``which`` 1)."""
    part = first = last = None
    first_total = last_total = 0
    for batch in batches:
        if batch.empty:
            continue
        pages, lengths = batch["page"], batch["n"]
        if part is None:
            part, first = int(batch["part"].iloc[0]), pages.iloc[0]
        first_total += int(lengths[pages == first].sum())
        tail = pages.iloc[-1]
        tail_total = int(lengths[pages == tail].sum())
        if tail == last:
            last_total += tail_total
        else:
            last, last_total = tail, tail_total
    if part is None:
        return
    rows = [(part, 0, first, first_total)]
    if last != first:
        rows.append((part, 1, last, last_total))
    yield pd.DataFrame(rows, columns=["part", "which", "page", "n"])


def carries_from_boundaries(boundaries: list[tuple[int, int, str, int]]) -> dict[int, int]:
    """For each partition, the length total its first page has in earlier partitions.

    ``boundaries`` are ``(part, which, page, total)`` rows from
    :func:`partition_boundary_totals` over a range-sorted table, so a page spanning
    several partitions is the last page of each but the final one.
    """
    by_part: dict[int, list[tuple[str, int]]] = {}
    for part, _, page, total in sorted(boundaries):
        by_part.setdefault(part, []).append((page, total))
    carry: dict[int, int] = {}
    running_page, running = None, 0
    for part in sorted(by_part):
        (first, first_total), *rest = by_part[part]
        carry[part] = running if first == running_page else 0
        if rest:
            running_page, running = rest[-1]
        else:
            running_page, running = first, carry[part] + first_total
    return carry


def running_offsets(carry: dict[int, int]):
    """Per range-sorted partition: each row's offset, the total length of the same
    page's rows before it, earlier partitions (``carry``) included."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        page, total = None, 0
        for batch in batches:
            if batch.empty:
                continue
            pages, lengths = batch["page"], batch["n"]
            if page is None:
                page, total = pages.iloc[0], carry.get(int(batch["part"].iloc[0]), 0)
            group = pages.ne(pages.shift()).cumsum()
            before = lengths.groupby(group).cumsum() - lengths
            carried = total if pages.iloc[0] == page else 0
            offsets = before + (group == 1) * carried
            page, total = pages.iloc[-1], int(offsets.iloc[-1] + lengths.iloc[-1])
            yield pd.DataFrame({"page": pages, "links": batch["links"],
                                "offset": offsets.astype("int64")})
    return compute


def empty_links():
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def known_links():
    """The link list without null targets; a null list is empty."""
    return F.filter(F.coalesce("links", empty_links()), lambda target: target.isNotNull())


def distinct_rows(adjacency: DataFrame) -> DataFrame:
    """Adjacency rows with null lists made empty, null targets left out and exact repeats
    removed."""
    return (adjacency
            .select("page", known_links().alias("links"))
            .dropDuplicates(["page", "links"]))


def link_occurrences(rows: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per link occurrence, repeats and self-links kept."""
    return (rows.select(F.col("page").alias("src"), F.explode("links").alias("dst"))
            .where(F.col("dst").isNotNull()))


def edges_with_positions(rows: DataFrame) -> DataFrame:
    """``(src, pos, dst)`` per link of each page's combined list.

    A page's list is the concatenation of its distinct rows' lists in ascending
    order of the lists (element by element, a prefix first); ``pos`` counts from 0
    across the whole concatenation.

    The offsets are a prefix sum of list lengths within each page, computed so that
    a page with a very large number of rows is still spread over many tasks: the
    rows are range-sorted by ``(page, links)`` and written once; each partition sums
    its lengths locally; and a page that continues from earlier partitions receives
    their total as a carry.  Only two boundary totals per partition reach the
    driver.
    """
    sorted_rows = (rows.where(F.size("links") > 0)
                   .select("page", "links", F.size("links").cast("long").alias("n"))
                   .orderBy("page", "links")
                   .withColumn("part", F.spark_partition_id())
                   .checkpoint(eager=True))
    boundaries = sorted_rows.select("part", "page", "n").mapInPandas(
        partition_boundary_totals, "part int, which int, page string, n long").collect()
    carry = carries_from_boundaries([tuple(r) for r in boundaries])
    offsets = sorted_rows.select("part", "page", "links", "n").mapInPandas(
        running_offsets(carry), "page string, links array<string>, offset long")
    return offsets.select(
        F.col("page").alias("src"), F.posexplode("links").alias("p", "dst"), "offset",
    ).select("src", (F.col("offset") + F.col("p")).cast("int").alias("pos"), "dst")


def adjacency_from_edges(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """``(page, links)`` from ``(page)`` names and ``(src, pos, dst)`` edges: each page's
    targets in ``pos`` order, and an empty list for a page without edges."""
    lists = (edges.groupBy("src")
             .agg(F.array_sort(F.collect_list(F.struct("pos", "dst"))).alias("pairs"))
             .select(F.col("src").alias("page"),
                     F.transform("pairs", lambda p: p["dst"]).alias("links")))
    names = pages.select("page").distinct()
    return (names.join(lists, "page", "left")
            .select("page", F.coalesce("links", empty_links()).alias("links")))


def node_stats(rows: DataFrame) -> DataFrame:
    """Per node: ``page``, ``is_missing``, ``out_degree`` and ``in_degree``.

    One aggregation over page rows and link occurrences, keyed by name.  Null lists are empty
    and null targets don't count.
    """
    as_page = rows.select(F.col("page"), F.lit(1).alias("is_page"),
                          F.size(known_links()).cast("long").alias("out_n"),
                          F.lit(0).cast("long").alias("in_n"))
    as_target = link_occurrences(rows).select(
        F.col("dst").alias("page"), F.lit(0).alias("is_page"),
        F.lit(0).cast("long").alias("out_n"), F.lit(1).cast("long").alias("in_n"))
    return (as_page.unionByName(as_target)
            .groupBy("page")
            .agg((F.max("is_page") == 0).alias("is_missing"),
                 F.sum("out_n").alias("out_degree"),
                 F.sum("in_n").alias("in_degree")))


def graph_nodes(adjacency: DataFrame) -> DataFrame:
    """Every node with whether it is missing and its out-degree."""
    return node_stats(distinct_rows(adjacency)).select("page", "is_missing", "out_degree")


def missing_pages(adjacency: DataFrame) -> DataFrame:
    """Distinct link targets that never occur as a page."""
    return node_stats(adjacency).where("is_missing").select("page")


def graph_counts(adjacency: DataFrame) -> DataFrame:
    """One row: pages, missing pages, all nodes and dangling nodes (no outgoing links).

    Repeated rows change none of these, so whole link lists need not be compared.
    """
    stats = node_stats(adjacency)
    return stats.agg(
        F.count_if(~F.col("is_missing")).alias("n_pages"),
        F.count_if(F.col("is_missing")).alias("n_missing"),
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if(F.col("out_degree") == 0).alias("n_dangling"),
    )


def degree_distribution(adjacency: DataFrame) -> DataFrame:
    """Number of nodes per out-degree and per in-degree (``kind`` 'out' or 'in')."""
    stats = node_stats(distinct_rows(adjacency))
    degrees = stats.select(
        F.explode(F.array(
            F.struct(F.lit("out").alias("kind"), F.col("out_degree").alias("degree")),
            F.struct(F.lit("in").alias("kind"), F.col("in_degree").alias("degree")),
        )).alias("d"))
    return (degrees.groupBy(F.col("d.kind").alias("kind"), F.col("d.degree").alias("degree"))
            .agg(F.count(F.lit(1)).alias("n_nodes")))


def with_positions(top: DataFrame, *order) -> DataFrame:
    """Number the rows of an already limited result 1, 2, ... in ``order``.

    Only for results bounded by a top-k limit: the window has no partition key.
    """
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_inlinked_pages(adjacency: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` nodes with the most incoming links, ties by name."""
    stats = node_stats(distinct_rows(adjacency))
    order = [F.col("in_degree").desc(), F.col("page").asc()]
    top = stats.orderBy(*order).limit(k)
    return with_positions(top, *order).select(
        "position", "page", F.col("in_degree").alias("n_inlinks"))


def wanted_pages(adjacency: DataFrame) -> DataFrame:
    """Missing pages with how often they are linked and by how many distinct pages."""
    rows = distinct_rows(adjacency)
    pair_counts = (link_occurrences(rows).groupBy("dst", "src")
                   .agg(F.count(F.lit(1)).alias("n")))
    per_target = pair_counts.groupBy("dst").agg(
        F.sum("n").alias("n_links"), F.count(F.lit(1)).alias("n_sources"))
    pages = rows.select("page").distinct()
    return (per_target.join(pages, per_target.dst == pages.page, "left_anti")
            .select(F.col("dst").alias("page"), "n_links", "n_sources"))


def sample_pages(adjacency: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Every row of about ``fraction`` of the page names, chosen by a hash of name and seed.

    The choice depends only on the name and the seed, so it is the same whatever the
    partitioning or row order, and all rows of a chosen name are kept.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    bits53 = F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), F.col("page")), 11)
    return adjacency.where(bits53 < F.lit(int(fraction * (1 << 53))))
