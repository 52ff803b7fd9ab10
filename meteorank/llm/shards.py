"""Contiguous shards of nearly equal size, cut from global prefix sums of bytes.

Documents are laid out in id order over many partitions.  Each partition sums its own
bytes and rows; the running totals of those few figures place every partition, so each
document's position in the whole corpus is known without a global sort into one task.
A shard ends where its equal share of the bytes ends, so a shard's size differs from
that share by less than one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteorank.llm.steps import stored

#: What a stored document costs beside its text.
RECORD_BYTES = 16


def shard_plan(docs: DataFrame, shards: int, record_bytes: int = RECORD_BYTES) -> DataFrame:
    """Per row of ``docs``: doc_id, size, text_crc32, shard and slot within the shard.

    A null text has no bytes and checksum 0.  Null ids come first; rows with equal ids
    are ordered by checksum and size, and entirely equal rows get neighbouring places.
    An empty table gives no rows.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = stored(docs.select(
        "doc_id", (F.octet_length(text) + record_bytes).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32")), "document-sizes")
    order = ["doc_id", "text_crc32", "size"]
    laid_out = stored(sizes.repartitionByRange(*order)
                      .withColumn("part", F.spark_partition_id()), "document-order")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = laid_out.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    parts = parts.select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everywhere).alias("total"))

    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = (laid_out
              .withColumns({"through": F.sum("size").over(within),
                            "nth": F.count("*").over(within)})
              .join(parts, "part")
              .withColumn("middle", 2 * (F.col("bytes_before") + F.col("through")) - F.col("size"))
              .select("doc_id", "size", "text_crc32",
                      F.expr(f"int(middle * {shards} div (2 * total))").alias("shard"),
                      (F.col("rows_before") + F.col("nth") - 1).alias("place")))
    placed = stored(placed, "document-places")
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write the documents with all their columns to ``path``, one folder per shard, in
    slot order.  Ids must be unique; columns named shard or slot are replaced."""
    plan = shard_plan(docs, shards).select("doc_id", "shard", "slot")
    (docs.drop("shard", "slot").join(plan, "doc_id")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
