"""Text formats of the link graph and of rank snapshots.

Adjacency text: one line per row, ``page<TAB>[a, b, c]``; ``[]`` means no links.
Rank snapshot text: one folder per iteration, one line per node,
``page<TAB>rank[<TAB>link]...``; a node without links ends after its rank.

Writers validate names inside the Spark job: a name that would break the format
fails the job with an error instead of writing an unreadable file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteorank.sources.files import exists, list_dirs, write_text_file

ADJACENCY_FORBIDDEN = r"[\t\n\r\[\]]|, "
SNAPSHOT_FORBIDDEN = r"[\t\n\r]"
ITERATION_DIR = "iteration="


def _guard(value, names_ok, message: str):
    return F.when(names_ok, value).otherwise(F.raise_error(F.lit(message)).cast("string"))


def is_writable(page: Column, links: Column) -> Column:
    """Whether the text form of a row reads back as the same row."""
    return (~page.rlike(ADJACENCY_FORBIDDEN) & ~F.exists(links, lambda x: x.rlike(ADJACENCY_FORBIDDEN))
            & ~((F.size(links) == 1) & (F.get(links, F.lit(0)) == "")))


def adjacency_lines(adjacency: DataFrame, strict: bool = True) -> DataFrame:
    """``page<TAB>[a, b]`` per row; null lists are written as ``[]``.

    A row that could not be read back fails the job, or is written as it is when not
    ``strict``.
    """
    links = F.coalesce(F.col("links"), F.array().cast("array<string>"))
    ok = is_writable(F.col("page"), links) if strict else F.lit(True)
    line = F.concat(F.col("page"), F.lit("\t["), F.array_join(links, ", "), F.lit("]"))
    return adjacency.select(_guard(line, ok, "adjacency name holds a tab, newline, "
                                   "bracket or ', ' and cannot be written as text")
                            .alias("value"))


def write_adjacency_text(adjacency: DataFrame, path: str, compression: str | None = None,
                         strict: bool = True) -> None:
    writer = adjacency_lines(adjacency, strict).write
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def parse_adjacency_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Typed ``(page, links)`` rows from adjacency text lines."""
    page = F.substring_index(F.col(col), "\t", 1)
    rest = F.expr(f"substring(`{col}`, length(substring_index(`{col}`, '\t', 1)) + 2)")
    inner = F.regexp_extract(rest, r"(?s)^\[(.*)\]\z", 1)
    links = F.when(F.length(inner) == 0, F.array().cast("array<string>")).otherwise(
        F.split(inner, ", ", -1))
    return lines.select(page.alias("page"), links.alias("links"))


def read_adjacency_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return parse_adjacency_lines(spark.read.text(path, lineSep="\n"))


def snapshot_lines(nodes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``page<TAB>rank[<TAB>link]...`` per node of ``(page, rank, links)``, with the
    ``keep`` columns carried alongside."""
    links = F.coalesce(F.col("links"), F.array().cast("array<string>"))
    ok = (~F.col("page").rlike(SNAPSHOT_FORBIDDEN)
          & ~F.exists(links, lambda x: x.rlike(SNAPSHOT_FORBIDDEN)))
    line = F.concat_ws("\t", F.col("page"), F.col("rank").cast("string"), links)
    return nodes.select(*keep, _guard(line, ok, "snapshot name holds a tab or newline")
                        .alias("value"))


def snapshot_path(root: str, iteration: int) -> str:
    return f"{root.rstrip('/')}/{ITERATION_DIR}{iteration}"


def write_snapshot(nodes: DataFrame, root: str, iteration: int) -> str:
    """Write one iteration's ``(page, rank, links)`` into its own folder under ``root``."""
    path = snapshot_path(root, iteration)
    snapshot_lines(nodes).write.text(path)
    return path


def write_snapshots(rows: DataFrame, root: str) -> None:
    """Write ``(iteration, page, rank, links)`` rows of many iterations at once, one
    folder per iteration under ``root``, in a single job.

    The job commits all folders together; each then gets its own completion marker,
    as a folder written by :func:`write_snapshot` has.
    """
    (snapshot_lines(rows, keep=("iteration",)).write
     .partitionBy("iteration").text(root))
    for name in list_dirs(rows.sparkSession, root):
        if name.startswith(ITERATION_DIR):
            write_text_file(rows.sparkSession, f"{root.rstrip('/')}/{name}/_SUCCESS", "")


def saved_iterations(spark: SparkSession, root: str) -> list[int]:
    """Iterations with a completed snapshot folder under ``root``."""
    found = []
    for name in list_dirs(spark, root):
        if name.startswith(ITERATION_DIR) and name[len(ITERATION_DIR):].isdigit():
            if exists(spark, f"{snapshot_path(root, int(name[len(ITERATION_DIR):]))}/_SUCCESS"):
                found.append(int(name[len(ITERATION_DIR):]))
    return sorted(found)


def parse_snapshot_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    parts = F.split(F.col(col), "\t", -1)
    return lines.select(F.get(parts, 0).alias("page"),
                        F.get(parts, 1).cast("double").alias("rank"),
                        F.slice(parts, 3, F.greatest(F.size(parts) - 2, F.lit(0))).alias("links"))


def read_snapshot(spark: SparkSession, root: str, iteration: int | None = None) -> DataFrame:
    """``(page, rank, links)`` of a saved iteration; by default the greatest one."""
    if iteration is None:
        saved = saved_iterations(spark, root)
        if not saved:
            raise FileNotFoundError(f"no completed snapshot under {root}")
        iteration = saved[-1]
    return parse_snapshot_lines(spark.read.text(snapshot_path(root, iteration)))
