"""Top-k reports over ranks.

``orderBy(...).limit(k)`` plans as a per-task top-k followed by one merge of at
most ``k`` rows per task (``TakeOrderedAndProject``), so no full sort happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteorank.operators.graph import with_positions


def rank_sort_key(rank: Column, digits: int = 12) -> Column:
    """``rank`` rounded to ``digits`` significant decimal digits, as a double, so that
    ranks differing only by floating-point noise sort as ties."""
    return F.format_string(f"%.{digits - 1}e", rank).cast("double")


def top_k_pages(ranks: DataFrame, k: int = 100, round_digits: int | None = None) -> DataFrame:
    """The ``k`` highest-ranked pages, rank descending then page ascending, numbered
    from 1.  Tied pages get separate rows.  With ``round_digits``, ranks are compared
    after rounding to that many significant digits (the reported rank is not rounded).
    """
    key = rank_sort_key(F.col("rank"), round_digits) if round_digits else F.col("rank")
    order = [F.col("sort_key").desc(), F.col("page").asc()]
    top = ranks.select("page", "rank", key.alias("sort_key")).orderBy(*order).limit(k)
    return with_positions(top, *order).select("position", "page", "rank")


def top_k_distinct_ranks(ranks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest distinct rank values, each with the greatest page name holding it."""
    per_rank = ranks.groupBy("rank").agg(F.max("page").alias("page"))
    order = [F.col("rank").desc()]
    top = per_rank.orderBy(*order).limit(k)
    return with_positions(top, *order).select("position", "rank", "page")


def rank_changes(before: DataFrame, after: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` nodes whose rank moved most between two ``(page, rank)`` tables.

    A node present in only one table counts as rank 0 in the other.  Ordered by the
    absolute change descending, then page.
    """
    b = before.select("page", F.col("rank").alias("rank_before"))
    a = after.select("page", F.col("rank").alias("rank_after"))
    joined = (b.join(a, "page", "full_outer")
              .select("page", F.coalesce("rank_before", F.lit(0.0)).alias("rank_before"),
                      F.coalesce("rank_after", F.lit(0.0)).alias("rank_after"))
              .withColumn("change", F.col("rank_after") - F.col("rank_before")))
    order = [F.abs(F.col("change")).desc(), F.col("page").asc()]
    top = joined.orderBy(*order).limit(k)
    return with_positions(top, *order).select(
        "position", "page", "rank_before", "rank_after", "change")
