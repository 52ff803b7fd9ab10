"""From page-dump lines to the link graph.

A dump line is ``name:xhtml``.  Each line gets a status, tested in order:

* ``no_delimiter``: the line has no colon;
* ``excluded_name``: the name (text before the first colon) is empty or contains
  ``~`` (talk, user and image pages);
* ``malformed``: the html is not a well-formed XML document once each bare
  `` & `` is escaped;
* ``ok``: the page enters the graph with the normalized links found inside its
  ``bodyContent`` division.

Only lines with an acceptable name are parsed, and parsing happens where the
line is read; what is shuffled afterwards is names, hashes and link lists, never
the html.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteorank.functions.links import failed_rule, pages_from_hrefs
from meteorank.functions.xhtml import extract_anchors

NO_DELIMITER = "no_delimiter"
EXCLUDED_NAME = "excluded_name"
MALFORMED = "malformed"
OK = "ok"
ACCEPTABLE_NAME = r"^[^~]+$"


def split_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(line, page, html)``: the line split at its first colon; page and html are
    null when there is no colon."""
    line = F.col(col)
    at = F.instr(line, ":")
    has = at > 0
    return lines.select(
        line.alias("line"),
        F.when(has, F.substring_index(line, ":", 1)).alias("page"),
        F.when(has, F.expr(f"substring(`{col}`, instr(`{col}`, ':') + 1)")).alias("html"),
    )


def scan_page_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Rows of lines holding a colon: ``(page, html)``, later colons kept in html."""
    return split_lines(lines, col).where(F.col("page").isNotNull()).select("page", "html")


def acceptable_name(page=None):
    page = F.col("page") if page is None else page
    return page.rlike(ACCEPTABLE_NAME)


def filter_page_names(pages: DataFrame) -> DataFrame:
    """``(page, html)`` rows whose name is non-empty and has no ``~``."""
    return pages.where(acceptable_name())


def parse_status(lines: DataFrame, col: str = "line", strict: bool = True,
                 tag: str = "div", element_id: str | None = "bodyContent") -> DataFrame:
    """``(line, page, html, status, hrefs)`` per line; hrefs only for ``ok`` lines.

    The anchor scanner runs on lines with an acceptable name only; other lines pass
    it a null and cost nothing.
    """
    split = split_lines(lines, col)
    name_ok = F.coalesce(acceptable_name(), F.lit(False))
    parsed = split.withColumn("parsed", extract_anchors(
        F.when(name_ok, F.col("html")), strict, tag, element_id))
    status = (F.when(F.col("page").isNull(), F.lit(NO_DELIMITER))
              .when(~name_ok, F.lit(EXCLUDED_NAME))
              .when(~F.col("parsed.ok"), F.lit(MALFORMED))
              .otherwise(F.lit(OK)))
    return parsed.select("line", "page", "html", status.alias("status"),
                         F.col("parsed.hrefs").alias("hrefs"))


def extract_links(lines: DataFrame, col: str = "line", strict: bool = True,
                  tag: str = "div", element_id: str | None = "bodyContent") -> DataFrame:
    """``(page, ok, hrefs)`` for every line with an acceptable name."""
    split = split_lines(lines, col).where(F.coalesce(acceptable_name(), F.lit(False)))
    parsed = split.withColumn("parsed", extract_anchors("html", strict, tag, element_id))
    return parsed.select("page", F.col("parsed.ok").alias("ok"),
                         F.col("parsed.hrefs").alias("hrefs"))


def extract_links_lenient(lines: DataFrame, col: str = "line", tag: str = "div",
                          element_id: str | None = "bodyContent") -> DataFrame:
    """``(page, well_formed, hrefs)`` for every line with an acceptable name, hrefs read
    by a forgiving HTML reader so that malformed pages still give their links."""
    split = split_lines(lines, col).where(F.coalesce(acceptable_name(), F.lit(False)))
    parsed = split.withColumn("parsed", extract_anchors("html", True, tag, element_id, recover=True))
    return parsed.select("page", F.col("parsed.ok").alias("well_formed"),
                         F.col("parsed.hrefs").alias("hrefs"))


def normalize_links(extracted: DataFrame) -> DataFrame:
    """``(page, links)`` for well-formed pages: hrefs turned into page names."""
    return (extracted.where(F.col("ok"))
            .select("page", pages_from_hrefs("hrefs").alias("links")))


def accepted_pages(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(page, line_hash, links)`` for each distinct ``ok`` line.

    Identical lines count once.  Lines are identified by a SHA-256 of their html,
    so the de-duplicating shuffle carries hashes and link lists, not whole pages.
    """
    status = parse_status(lines, col)
    return (status.where(F.col("status") == OK)
            .select("page", F.sha2(F.col("html"), 256).alias("line_hash"),
                    pages_from_hrefs("hrefs").alias("links"))
            .dropDuplicates(["page", "line_hash"]))


def combine_link_lists(pages: DataFrame) -> DataFrame:
    """One row per page; the lists of its distinct lines concatenated in ascending
    order of the lists (element by element, a prefix first)."""
    return (pages.groupBy("page")
            .agg(F.flatten(F.array_sort(F.collect_list("links"))).alias("links")))


def build_adjacency(lines: DataFrame, col: str = "line") -> DataFrame:
    """The adjacency list of a dump: one row per accepted page with its ordered links."""
    return combine_link_lists(accepted_pages(lines, col))


def graph_input(lines: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """``(pages, links)`` for PageRank straight from a dump, without collecting lists:
    accepted page names and one ``(src, dst)`` row per link occurrence.

    The parsed lines (names, hashes and link lists, no html) are checkpointed, so the
    dump is decompressed and parsed once however often the graph is read.
    """
    accepted = accepted_pages(lines, col).checkpoint(eager=True)
    links = accepted.select(F.col("page").alias("src"), F.explode("links").alias("dst"))
    return accepted.select("page"), links


def judged_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(line, page, html, reason)`` per line: accepted lines have their html and no
    reason, rejected ones the whole line and the reason."""
    accepted = F.col("status") == OK
    return parse_status(lines, col).select(
        F.when(~accepted, F.col("line")).alias("line"), "page",
        F.when(accepted, F.col("html")).alias("html"),
        F.when(~accepted, F.col("status")).alias("reason"))


def link_normalization_audit(lines: DataFrame, col: str = "line") -> DataFrame:
    """Per accepted page: its body hrefs, how many each rule drops, and how many are kept.

    Identical lines count once; the different lines of a name add up.
    """
    distinct = (parse_status(lines, col).where(F.col("status") == OK)
                .select("page", F.sha2(F.col("html"), 256).alias("line_hash"),
                        F.transform("hrefs", lambda href: F.coalesce(failed_rule(href), F.lit("kept")))
                        .alias("outcomes"))
                .dropDuplicates(["page", "line_hash"]))

    def total(outcome: str) -> Column:
        some = F.size(F.filter("outcomes", lambda x: x == outcome))
        return F.sum(some.cast("long")).alias(f"n_{outcome}")

    return distinct.groupBy("page").agg(
        F.sum(F.size("outcomes").cast("long")).alias("n_hrefs"),
        *[total(o) for o in ("no_dot", "no_slash", "bad_ending", "bad_name", "kept")])
