"""Named page-dump queries over a folder of stored tables (``page_dump`` holds the
dump's lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteorank import tables
from meteorank.operators import pages as pg
from meteorank.session import new_work_path
from meteorank.sources import outcomes


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.PAGE_DUMP, ["line"])


def filter_page_names(spark: SparkSession, folder: str) -> DataFrame:
    return pg.filter_page_names(pg.scan_page_lines(_lines(spark, folder)))


def page_parse_status(spark: SparkSession, folder: str) -> DataFrame:
    return pg.parse_status(_lines(spark, folder)).select("page", "status")


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    return pg.extract_links(_lines(spark, folder))


def extract_links_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Body-content hrefs of every acceptable page, read as HTML so that pages that are
    not well-formed XML still give their links; ``well_formed`` tells which were."""
    return pg.extract_links_lenient(_lines(spark, folder))


def normalize_links(spark: SparkSession, folder: str) -> DataFrame:
    return pg.normalize_links(pg.extract_links(_lines(spark, folder)))


def build_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return pg.build_adjacency(_lines(spark, folder))


def link_normalization_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many hrefs each link normalization rule drops, per accepted page."""
    return pg.link_normalization_audit(_lines(spark, folder))


def page_dump_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the dump: write accepted pages apart from rejected lines with their reason
    to the work folder; returns the rejected."""
    judged = pg.judged_lines(_lines(spark, folder))
    path = new_work_path(spark, "page-dump-quarantine")
    outcomes.write_outcomes(judged, path)
    return outcomes.read_outcome(spark, path, judged.schema, outcomes.QUARANTINE).select(
        "line", "page", "reason")


# Expected-result SQL (DuckDB dialect) over the stored ``page_dump`` view.

SCAN_PAGE_DUMP_SQL = """
SELECT substr(line, 1, instr(line, ':') - 1) AS page, substr(line, instr(line, ':') + 1) AS html
FROM page_dump WHERE instr(line, ':') > 0
"""

FILTER_PAGE_NAMES_SQL = f"""
SELECT page, html FROM ({SCAN_PAGE_DUMP_SQL}) s WHERE page <> '' AND NOT contains(page, '~')
"""
