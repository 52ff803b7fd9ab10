"""Line-first cleaning: judge every line, drop the failing ones, then judge what is left.

A line fails when it neither ends a sentence nor is long enough to be a part of one, is
mostly capitals or mark-up symbols, is a row of navigation links, is short and carries a
page's boilerplate, or repeats an earlier line.  A
document is rejected when too few words remain, or when it was never worth cleaning: too
short, or made of repeated phrases.  All of it is built-in functions on one row at a
time, so nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteorank.llm.steps import let

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: A document that keeps less than this share of its words is rejected.
MIN_KEPT = 0.5

SENTENCE_ENDS = (".", "!", "?", "…", "。", "！", "？", "．", "｡", "।", "॥", "۔", "؟", "։", "።", "။", "។")
#: Thai and Lao have no mark for the end of a sentence.
UNMARKED_END = r"[\x{0E00}-\x{0EFF}]$"
#: From so many characters on, a line of ordinary words is text that was wrapped or never
#: punctuated: nearly all of it is letters and spaces.
LONG_LINE = 60
ORDINARY = r"[\p{L}\p{M} ]"
MIN_ORDINARY = 0.8
CLOSING_MARKS = " \t\r\"'”’»)]"
#: More than one of these in twenty characters marks tables, mark-up and link rows.
LAYOUT_SIGNS = "[#*$%&|<>»›·]"
BOILERPLATE = ("all rights reserved", "cookie policy", "cookie settings", "privacy policy",
               "terms of use", "terms of service", "enable javascript", "lorem ipsum",
               "subscribe to our newsletter")
#: Boilerplate stands in shorter lines than this; longer ones only mention it.
BOILERPLATE_LINE = 200

_POSITION_BITS = 28


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(tokens: Column) -> Column:
    """How many words stand in three-word windows that occur at least twice.

    Windows are sorted by a hash with the position in its low bits, so equal windows
    become neighbours; neighbours with equal hashes are then compared word by word.
    """
    mask = (1 << _POSITION_BITS) - 1

    def count(w: Column) -> Column:
        def window(word: Column, i: Column) -> Column:
            digest = F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2))
            return F.shiftleft(digest, _POSITION_BITS).bitwiseOR(i.cast("long"))

        def same(a: Column, b: Column) -> Column:
            equal = F.shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0
            i, j = (x.bitwiseAND(F.lit(mask)).cast("int") for x in (a, b))
            for k in range(3):
                equal = equal & (F.get(w, i + k) == F.get(w, j + k))
            return equal

        windows = F.sort_array(F.slice(F.transform(w, window), 1, F.size(w) - 2))
        twice = let(windows, lambda s: F.filter(
            s, lambda x, n: same(x, F.get(s, n - 1)) | same(x, F.get(s, n + 1))))
        starts = F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.lit(mask))))
        new = let(starts, lambda s: F.transform(s, lambda x, n: F.least(
            F.lit(3).cast("long"), F.coalesce(F.get(s, n + 1) - x, F.lit(3).cast("long")))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x)

    return F.when(F.size(tokens) < 3, 0).otherwise(let(tokens, count)).cast("long")


def _any(tests: list[Column]) -> Column:
    return reduce(or_, tests)


def _passes(line: Column) -> Column:
    spoken = let(F.rtrim(line, F.lit(CLOSING_MARKS)),
                 lambda end: _any([*[end.endswith(mark) for mark in SENTENCE_ENDS],
                                   end.rlike(UNMARKED_END)]))
    wrapped = (F.length(line) >= LONG_LINE) & (
        F.regexp_count(line, F.lit(ORDINARY)) >= MIN_ORDINARY * F.length(line))
    shouted = (F.upper(line) == line) & (F.lower(line) != line)
    boilerplate = (F.length(line) < BOILERPLATE_LINE) & let(F.lower(line), lambda low: _any([low.contains(p) for p in BOILERPLATE]))
    return ((spoken | wrapped) & ~shouted & ~boilerplate
            & (F.regexp_count(line, F.lit(LAYOUT_SIGNS)) * 20 < F.length(line)))


def clean_text(lines: Column) -> Column:
    """The lines that pass every rule, each once, joined again."""
    return F.array_join(F.filter(F.array_distinct(lines), _passes), "\n")


def judged(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, clean_text, the text's counts, base_failed and kept.

    A null or empty text has no words: its counts are 0, base_failed is true and kept
    false.  Repeated rows are judged alike, an empty table gives no rows, and columns
    other than doc_id and text are ignored.
    """
    split = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = split.withColumns({"tokens": words(F.col("text")),
                               "lines": F.split("text", "\n")})
    spoken = F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        "doc_id", F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(spoken, lambda s: F.size(s) - F.size(F.array_distinct(s)))
        .cast("long").alias("n_dup_lines"),
        repeated_words(F.col("tokens")).alias("n_repeat_words"),
        clean_text(F.col("lines")).alias("clean_text"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    enough = F.size(words(F.col("clean_text"))) >= MIN_KEPT * F.col("n_words")
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & enough))


def cleaned(docs: DataFrame) -> DataFrame:
    """The accepted documents with their cleaned texts, in the columns of ``docs``.

    Ids must be unique.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    verdicts = judged(docs.select(row.alias("doc_id"), "text")).where("kept")
    return verdicts.select(*[
        F.col("clean_text").alias(c) if c == "text" else F.col("doc_id")[c].alias(c)
        for c in docs.columns])
