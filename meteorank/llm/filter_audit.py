"""What each document filter removes, alone and in every order of the filters.

One pass over a text's bytes yields all counts the filters need.  It is a transducer with
two states, outside and inside a word, whose tables give the next state and the marks that
a byte emits.  The word spans it cuts go into a hash table that compares the bytes of
spans with equal hashes.  Documents then shrink to counts per part and set of failed
filters, from which every order of the filters follows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteorank.llm.steps import stored

PIECE_BYTES = 1 << 20
SPACES = b"\t\n\x0b\x0c\r "
SYMBOLS = b"#$%&*|"
OPENS, CLOSES, CAPITAL, CODE_POINT, SYMBOL = 1, 2, 4, 8, 16

#: The state after each byte: 1 inside a word, 0 outside.
NEXT_STATE = bytes(byte not in SPACES for byte in range(256))


def _marks(byte: int, state: int) -> int:
    inside = NEXT_STATE[byte]
    return (OPENS * (inside > state) | CLOSES * (inside < state)
            | CAPITAL * (ord("A") <= byte <= ord("Z")) | SYMBOL * (byte in SYMBOLS)
            | CODE_POINT * (byte & 0xC0 != 0x80))


#: What a byte emits, after a byte outside a word and after one inside.
MARKS = np.array([[_marks(byte, state) for byte in range(256)] for state in (0, 1)], np.uint8).ravel()

SIGNALS = ("n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols")


def text_signals(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, distinct words, capitals, code points and symbols of one UTF-8 text."""
    state = capitals = chars = symbols = 0
    opens, closes = [], []
    for at in range(0, len(text), PIECE_BYTES):
        piece = text[at:at + PIECE_BYTES]
        states = np.frombuffer(piece.translate(NEXT_STATE), np.uint8)
        row = np.zeros(len(piece), np.uint16)
        row[0], row[1:] = state, states[:-1]
        marks = MARKS[row * np.uint16(256) + np.frombuffer(piece, np.uint8)]
        opens += (np.flatnonzero(marks & OPENS) + at).tolist()
        closes += (np.flatnonzero(marks & CLOSES) + at).tolist()
        capitals += np.count_nonzero(marks & CAPITAL)
        chars += np.count_nonzero(marks & CODE_POINT)
        symbols += np.count_nonzero(marks & SYMBOL)
        state = int(states[-1])
    if state:
        closes.append(len(text))
    distinct = set(map(text.__getitem__, map(slice, opens, closes)))
    return len(opens), len(distinct), capitals, chars, symbols


def with_signals(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, the counts of :func:`text_signals`, and ``digest``, a SHA-256
    of the text.  A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*keep, F.unhex(F.sha2(text, 256)).alias("digest"),
                       text.cast("binary").alias("text"))
    schema = rows.drop("text").schema
    names = [*schema.names, *SIGNALS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [text_signals(text.as_py()) for text in batch.columns[-1]]
            columns = np.array(counts, np.int64).reshape(-1, len(SIGNALS)).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *map(pa.array, columns)], names)

    for name in SIGNALS:
        schema = schema.add(name, "long")
    return rows.mapInArrow(run, schema)


def standard_filters() -> dict[str, Column]:
    """When a document fails each filter, by its signals.  Copies of earlier documents are
    the business of :func:`filter_interactions`."""
    words, chars = F.col("n_words"), F.col("n_chars")
    return {"A": words < 200, "B": 100 * F.col("n_distinct") < 50 * words,
            "C": 100 * F.col("n_capitals") > 2 * chars, "D": F.col("n_symbols") > 0}


def failure_counts(judged: DataFrame, groups: Sequence[str], copy_bit: int) -> DataFrame:
    """Documents per ``groups`` and set of failed filters, with ``copy_bit`` added to
    ``failed`` for each copy of a text with a smaller doc_id.

    ``judged`` has doc_id, digest, failed and ``groups``.  All copies are first counted
    as failing; each text's first document is then moved to those that don't.  So no
    group of copies, however large, meets in one task.
    """
    keys = [*groups, "failed"]
    everyone = judged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    first = judged.groupBy("digest").agg(F.min(F.struct("doc_id", *keys)).alias("first"))
    moved = first.groupBy(*[F.col(f"first.{k}").alias(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("n"))
    as_copy = (F.col("failed").bitwiseOR(F.lit(copy_bit))).alias("failed")
    return (everyone.select(*groups, as_copy, "n")
            .union(moved.select(*groups, as_copy, -F.col("n")))
            .union(moved.select(*groups, "failed", "n"))
            .groupBy(*keys).agg(F.sum("n").alias("n")))


def _orders(names: str) -> list[tuple[str, int, int, int]]:
    """(order, step, bits of the filters before it, bit of its filter) for every order."""
    rows = []
    for order in permutations(names):
        bits = [1 << names.index(name) for name in order]
        rows += [("".join(order), i + 1, sum(bits[:i]), bits[i]) for i in range(len(order))]
    return rows


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str = "source",
                        copies: str = "E") -> DataFrame:
    """What every filter does at every step of every order, for each value of ``part``.

    ``docs`` has doc_id, text and ``part``; ``labels`` has doc_id, quality and toxic.  The
    filters are those of :func:`standard_filters` and ``copies``, which drops texts equal
    to one with a smaller doc_id.  Returns part, filter_order, step and the documents kept
    after the step, removed by it, redundant (failing its filter but removed earlier),
    unique_fails (failing no other filter), good_lost and toxic_lost (removed with these
    labels), and shapley, the filter's removals summed over all orders.

    Null texts and parts count as empty.  Of rows with equal ids and texts one counts as
    the first.  Repeated labels count once; a document without any is neither good nor
    toxic.  An empty table gives no rows.
    """
    filters = standard_filters()
    names = "".join(filters) + copies
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())),
                 F.lit(0)).alias("failed")
    signals = with_signals(docs.select("doc_id", "text", F.coalesce(part, F.lit("")).alias("part")),
                           ["doc_id", "part"])
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    judged = stored(signals.select("doc_id", "part", "digest", failed).join(marks, "doc_id", "left")
                    .fillna(False, ["good", "toxic"]), "judged")
    counts = failure_counts(judged, ["part", "good", "toxic"], 1 << len(filters))

    # Sums for each filter and set of filters before it; the order within the set is
    # irrelevant, so there are far fewer of these than steps.
    steps = docs.sparkSession.createDataFrame(
        _orders(names), "filter_order string, step int, earlier int, filter int")
    settings = sorted({row[2:] for row in _orders(names)})
    setting = F.explode(F.array(*[F.struct(F.lit(earlier).alias("earlier"), F.lit(bit).alias("filter"))
                                  for earlier, bit in settings]))
    fails = F.col("failed").bitwiseAND(F.col("filter")) != 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) != 0

    def total(condition: Column, amount: Column = F.col("n")) -> Column:
        return F.sum(F.when(condition, amount).otherwise(F.lit(0))).cast("long")

    orders = factorial(len(names))
    sums = (counts.select("*", setting.alias("setting")).select("*", "setting.*")
            .groupBy("part", "earlier", "filter").agg(
                total(~gone & ~fails).alias("kept"), total(~gone & fails).alias("removed"),
                total(gone & fails).alias("redundant"),
                total(F.col("failed") == F.col("filter")).alias("unique_fails"),
                total(~gone & fails & F.col("good")).alias("good_lost"),
                total(~gone & fails & F.col("toxic")).alias("toxic_lost"),
                # A document falls to each of its failed filters in an equal share of orders.
                total(fails, F.expr(f"n * ({orders} div greatest(bit_count(failed), 1))"))
                .alias("shapley")))
    return sums.join(F.broadcast(steps), ["earlier", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        "good_lost", "toxic_lost", "shapley")
