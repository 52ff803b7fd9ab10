"""Benchmark decontamination with suffix arrays over the training texts.

Each megabyte of training text is a shard with its own suffix array over words.  Every
suffix of the benchmark items is looked up in it by binary search, which finds all places
where the item's next words stand verbatim; overlapping places join into the longest
matches.  Suffixes are compared to the depth of one window, and a shard's array leaves
out those whose first words begin no benchmark suffix, since no search can end there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteorank.llm.steps import text_results
from meteorank.llm.words import LETTERS, Words, grams, text_words

WINDOW = 13
#: Benchmark text that one pass over the documents searches for.
BLOCK_BYTES = 32 << 20

_SEED = 4
_TABLE_BITS = 22


def _suffix_keys(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """The words from each start to its end, at most ``depth``, as strings that sort alike."""
    at = starts[:, None] + np.arange(depth)
    words = np.where(at < ends[:, None], hashes[np.minimum(at, len(hashes) - 1)] | np.uint64(1), 0)
    return words.astype(">u8").view(f"S{8 * depth}").ravel()


class BenchmarkSuffixes:
    """The distinct windows of some benchmark items, and the items that hold each."""

    def __init__(self, texts: pa.Array, window: int):
        self.window = window
        keys, seeds, lengths, owners = [], [], [], []
        for row, to, words in text_words(texts, LETTERS):
            for item in range(row, to):
                first, last = words.first[item - row], words.first[item - row + 1]
                length = min(window, last - first)
                if not length:
                    continue
                starts = np.arange(first, last - length + 1)
                keys.append(_suffix_keys(words.hashes, starts, starts + length, window))
                seeds.append(grams(words.hashes[first:last], min(_SEED, length))[:len(starts)])
                lengths.append(np.full(len(starts), length))
                owners.append(np.full(len(starts), item))
        keys = np.concatenate([np.zeros(0, f"S{8 * window}"), *keys])
        self.keys, place, group = np.unique(keys, return_index=True, return_inverse=True)
        self.lengths = np.concatenate([np.zeros(0, np.int64), *lengths])[place]
        self.seeds = np.concatenate([np.zeros(0, np.uint64), *seeds])[place]
        order = np.argsort(group, kind="stable")
        self.owners = np.concatenate([np.zeros(0, np.int64), *owners])[order]
        self.owned = np.searchsorted(group[order], np.arange(len(self.keys) + 1))
        self.seed_sizes = np.unique(np.minimum(self.lengths, _SEED)).tolist()
        self._table = np.zeros(1 << _TABLE_BITS, bool)
        self._table[self.seeds & np.uint64((1 << _TABLE_BITS) - 1)] = True

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, start and end of every occurrence in the shard's texts."""
        text_end = np.repeat(words.first[1:], words.counts)
        starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for size in self.seed_sizes:
            seeds = grams(words.hashes, size)
            at = np.flatnonzero(self._table[seeds & np.uint64((1 << _TABLE_BITS) - 1)])
            at = at[(at + size <= text_end[at]) & np.isin(seeds[at], self.seeds)]
            starts.append(at)
            found.append(seeds[at])
        starts = np.unique(np.concatenate(starts))
        if not len(starts):
            return starts, starts, starts
        keys = _suffix_keys(words.hashes, starts, text_end[starts], self.window)
        order = np.argsort(keys)
        suffixes, keys = starts[order], keys[order]

        tests = np.flatnonzero(np.isin(self.seeds, np.concatenate(found)))
        low = np.searchsorted(keys, self.keys[tests], "left")
        high = np.searchsorted(keys, self._past(tests), "right")
        hits = high - low
        windows = np.repeat(tests, hits)
        rank = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
        begin = suffixes[np.repeat(low, hits) + rank]
        return windows, begin, begin + self.lengths[windows]

    def _past(self, tests: np.ndarray) -> np.ndarray:
        """The last key that begins with each window's words."""
        words = self.keys[tests].astype(f"S{8 * self.window}").view(np.uint8)
        words = words.reshape(len(tests), -1).copy()
        words[np.arange(8 * self.window) >= 8 * self.lengths[tests, None]] = 255
        return words.view(f"S{8 * self.window}").ravel()


def _runs(hit: np.ndarray, first: np.ndarray) -> list[list[dict]]:
    """For each text, the stretches of hit words, counted from its first word."""
    edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
    out: list[list[dict]] = [[] for _ in first[1:]]
    for start, end in edges.reshape(-1, 2).tolist():
        text = int(np.searchsorted(first, start, "right")) - 1
        while start < end:
            stop = min(end, int(first[text + 1]))
            if stop > start:
                out[text].append({"start": start - int(first[text]), "end": stop - int(first[text])})
            start, text = stop, text + 1
    return out


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find every verbatim occurrence of benchmark passages in the documents.

    A passage is ``window`` consecutive words of an item, or the whole of a shorter item.
    Adds to ``row`` (all columns of ``docs``): n_words, n_hit (words inside an
    occurrence), matches (the longest verbatim stretches, in words, from ``start`` to
    before ``end``) and items (ids of the items found, as sorted distinct strings; a null
    id is an empty string).  Null and empty texts have no words, and items without words
    match nothing.  A benchmark larger than ``block_bytes`` is searched for in several
    passes, so its size is bounded on the driver and in each task.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / block_bytes))

    schema = ("found_words bigint, found_matches array<struct<start:int,end:int>>, "
              "found_items array<string>")
    searched = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.from_json(F.lit("[]"), "array<struct<start:int,end:int>>").alias("matches"),
        F.array().cast("array<string>").alias("items"))
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).toArrow()
        names = block["item"].to_pylist()
        suffixes = spark.sparkContext.broadcast(
            BenchmarkSuffixes(block["text"].combine_chunks(), window))

        def search(texts: pa.Array, names=names, suffixes=suffixes) -> list:
            counts, matches, found = [], [], []
            for _, _, words in text_words(texts, LETTERS):
                windows, begin, end = suffixes.value.search(words)
                steps = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(steps, begin, 1)
                np.add.at(steps, end, -1)
                counts += words.counts.tolist()
                matches += _runs(np.cumsum(steps[:-1]) > 0, words.first)
                found += _items(suffixes.value, windows, begin, words, names)
            return [counts, matches, found]

        result = text_results(searched, search, schema)
        searched = result.select("row.doc", "row.text", F.col("found_words").alias("n_words"),
                                 F.concat("row.matches", "found_matches").alias("matches"),
                                 F.array_union("row.items", "found_items").alias("items"))
    if blocks > 1:
        searched = searched.withColumn("matches", _joined(F.col("matches")))
    length = F.aggregate("matches", F.lit(0).cast("long"),
                         lambda total, m: total + m["end"] - m["start"])
    return searched.select(F.col("doc").alias("row"), "n_words", length.alias("n_hit"),
                           "matches", F.sort_array("items").alias("items"))


def _items(suffixes: BenchmarkSuffixes, windows, begin, words: Words, names) -> Iterator[list[str]]:
    texts = np.searchsorted(words.first, begin, "right") - 1
    out: list[set] = [set() for _ in words.counts]
    for text, window in set(zip(texts.tolist(), windows.tolist())):
        owners = suffixes.owners[suffixes.owned[window]:suffixes.owned[window + 1]]
        out[text].update(names[i] for i in owners)
    return map(list, out)


def _joined(matches):
    """Stretches found by separate passes, with overlapping and touching ones made one."""
    span = "struct<start:int,end:int>"
    return F.aggregate(
        F.sort_array(matches), F.from_json(F.lit("[]"), f"array<{span}>"),
        lambda done, m: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= m["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["end"], m["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(m))))


def is_contaminated(n_words, n_hit):
    """At least one word in twenty stands in a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    matches = benchmark_matches(docs, benchmark)
    return matches.where(~is_contaminated(F.col("n_words"), F.col("n_hit"))).select("row.*")
