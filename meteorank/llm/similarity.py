"""Exact Jaccard join of word-shingle sets that uses the relations between sets.

Two sets that link must share one of their rarest shingles, so only those are indexed.
Inside an index list the sets are rarely strangers: most are variants of one common text.
Each set therefore names a base among its lists, and the few shingles in which it differs
from the base stand for it.  The distance of two variants is the distance of their
differences, which answers three questions without comparing them: variants close to the
base are already connected through it; a variant far from the base can only link with one
that shares some of its differences; and the index over differences is cut at the
position from which too few could still agree.  Thousands of variants of one text thus
never meet pair by pair.

Equal sets count once throughout, however many documents share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteorank.llm.components import components
from meteorank.llm.steps import stored
from meteorank.llm.words import SPACED, mix, shingle_sets, text_words

SHINGLE_WORDS = 4
#: Percent of the union that linked sets share.
THRESHOLD = 85

#: Shingle frequencies are counted in this many slots.  They only order the shingles, so
#: shingles that share a slot cost time but never a link.
_WEIGHT_BITS = 18
#: The filter for sets to compare has sixteen bits or more for each, up to 32 MB in all.
#: Beyond that it lets more sets through, which costs time but never a link.
_FILTER_BITS = range(16, 29)
#: A base's signature differs in at most this share of its bits; unlike sets differ in half.
_ALIKE = 0.35
_HASH_BITS = 51


def _set_hash(shingles: np.ndarray) -> int:
    total = np.add.reduce(mix(shingles), dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64))[0]) >> (64 - _HASH_BITS)


def _scan(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for _, _, found in text_words(texts, SPACED):
        yield from shingle_sets(found, words)


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _WEIGHT_BITS)).astype(np.int64)


class _Order:
    """Rare shingles first; and sets by how common their shingles are."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self._logs = np.log2(np.maximum(weights, 1))

    def rarest(self, shingles: np.ndarray, count: int) -> np.ndarray:
        return shingles[np.argsort(self.weights[_slots(shingles)], kind="stable")[:count]]

    def key(self, shingles: np.ndarray) -> int:
        """Identifies a set.  Smaller keys go to sets whose shingles are more common, which
        makes the centre of a group of variants its smallest member."""
        rarity = 4095 - min(4095, int(100 * self._logs[_slots(shingles)].mean()))
        return rarity << _HASH_BITS | _set_hash(shingles)


def _signature(shingles: np.ndarray) -> bytes:
    """One parity bit per slot of the set, with about as many slots as shingles.  Two
    signatures never differ in more bits than the sets differ in shingles."""
    bits = max(6, int(len(shingles) - 1).bit_length())
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _fold(signature: bytes, size: int) -> bytes:
    bits = np.unpackbits(np.frombuffer(signature, np.uint8))
    return np.packbits(bits.reshape(size * 8, -1).sum(axis=1) & 1).tobytes()


def _differing(signature_a: bytes, signature_b: bytes) -> tuple[int, int]:
    """In how many bits two signatures differ, and how many the smaller one has."""
    size = min(len(signature_a), len(signature_b))
    if len(signature_a) != len(signature_b):
        signature_a, signature_b = _fold(signature_a, size), _fold(signature_b, size)
    bits = int.from_bytes(signature_a, "big") ^ int.from_bytes(signature_b, "big")
    return bits.bit_count(), 8 * size


class SimilarityJoin:
    """One join over the texts of ``docs`` (doc_id, text)."""

    def __init__(self, docs: DataFrame, words: int, percent: int):
        self.docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        self.words, self.percent = words, percent
        #: Linked sets differ in at most this share of their summed sizes.
        self.apart = (100 - percent) / (100 + percent)
        self.context = docs.sparkSession.sparkContext

    def run(self) -> DataFrame:
        sets = stored(self._sets_and_weights(), "shingle-sets")
        order = self.context.broadcast(_Order(self._weights(sets.where("slot IS NOT NULL"))))
        sets = sets.where("slot IS NULL").drop("slot")
        shared = self._shared_lists(order)
        self.involved = self._involved_sets(sets, shared)
        bases = self._bases(shared)
        others = stored(self._possible(self._other_pairs(shared, bases)), "near-pairs")
        variants = bases.where("key <> base")
        whole = self._whole_sets(variants.select("key").union(variants.select("base"))
                                 .union(others.select("a")).union(others.select("b")), order)
        diffs = stored(self._differences(variants, whole, order), "set-differences")
        pairs = self._possible(self._variant_pairs(diffs)).union(others)
        direct = diffs.where("linked").select(F.col("key").alias("a"), F.col("base").alias("b"))
        return self._labelled(sets, components(direct.union(self._linked(pairs, whole))))

    def _sets_and_weights(self) -> DataFrame:
        """Each document's set size, hash and signature, and per task how many sets use each
        slot of shingles."""
        words = self.words

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights = np.zeros(1 << _WEIGHT_BITS, np.int64)

            def rows(ids, sizes, hashes, signatures, slots) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [ids, pa.array(sizes, pa.int64()), pa.array(hashes, pa.int64()),
                     pa.array(signatures, pa.binary()), pa.array(slots, pa.int32())],
                    ["doc_id", "size", "hash", "signature", "slot"])

            for batch in batches:
                sizes, hashes, signatures = [], [], []
                for shingles in _scan(batch.column(1), words):
                    sizes.append(len(shingles))
                    hashes.append(_set_hash(shingles))
                    signatures.append(_signature(shingles))
                    np.add.at(weights, _slots(shingles), 1)
                yield rows(batch.column(0), sizes, hashes, signatures, [None] * len(sizes))
            used = np.flatnonzero(weights)
            nothing = [None] * len(used)
            yield rows(pa.nulls(len(used), pa.int64()), weights[used], nothing, nothing, used)

        return self.docs.mapInArrow(
            scan, "doc_id bigint, size bigint, hash bigint, signature binary, slot int")

    def _weights(self, counted: DataFrame) -> np.ndarray:
        """How many sets use each slot; the result has a fixed size."""
        table = counted.groupBy("slot").agg(F.sum("size").alias("sets")).toArrow()
        weights = np.zeros(1 << _WEIGHT_BITS, np.int64)
        weights[table["slot"].to_numpy()] = table["sets"].to_numpy()
        return weights

    def _index(self, order) -> DataFrame:
        """The rarest shingles of each set, enough that linked sets share one."""
        words, percent = self.words, self.percent

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                tokens, keys, counts = [np.zeros(0, np.uint64)], [], []
                for shingles in _scan(batch.column(0), words):
                    if len(shingles):
                        count = len(shingles) - -(-len(shingles) * percent // 100) + 1
                        tokens.append(order.value.rarest(shingles, count))
                        keys.append(order.value.key(shingles))
                        counts.append(count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(tokens).view(np.int64)),
                     pa.array(np.repeat(np.array(keys, np.int64), counts))], ["token", "key"])

        return self.docs.select("text").mapInArrow(scan, "token bigint, key bigint")

    def _shared_lists(self, order) -> DataFrame:
        """Index entries of tokens that several sets have, with the smallest key of each list."""
        index = self._index(order)
        lists = index.groupBy("token").agg(F.min("key").alias("lead"), F.max("key").alias("last"))
        lists = lists.where("lead < last").select("token", "lead")
        return stored(index.join(lists, "token").distinct(), "shared-lists")

    def _involved_sets(self, sets: DataFrame, shared: DataFrame) -> DataFrame:
        """Size, hash and signature of the sets that stand in shared lists."""
        keys = shared.select("key").distinct().withColumn(
            "hash", F.col("key").bitwiseAND(F.lit((1 << _HASH_BITS) - 1)))
        return stored(keys.join(sets.drop("doc_id").dropDuplicates(["hash"]), "hash"),
                      "involved-sets")

    def _whole_sets(self, keys: DataFrame, order) -> DataFrame:
        """All shingles of the sets that must be compared.

        A bitmap lets the other documents pass by unwritten; the few it lets through are
        never asked for.
        """
        words = self.words
        size = min(_FILTER_BITS[-1], max(_FILTER_BITS[0], (16 * keys.count()).bit_length()))
        last = (1 << size) - 1
        #: Spark numbers a bitmap's places from one.
        slot = F.col("key").bitwiseAND(F.lit(last)) + 1
        marked = (keys.select(slot.alias("slot"))
                  .groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket"))
                  .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits")))
        bits = np.zeros((last + 1) // 8, np.uint8)
        for row in marked.collect():
            part = np.frombuffer(row.bits, np.uint8)
            bits[(row.bucket - 1) * len(part):row.bucket * len(part)] = part
        wanted = self.context.broadcast(bits)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, seen = wanted.value, set()
            for batch in batches:
                rows: list[tuple] = []
                for shingles in _scan(batch.column(0), words):
                    place = _set_hash(shingles) & last
                    if len(shingles) and known[place >> 3] >> (place & 7) & 1:
                        key = order.value.key(shingles)
                        if key not in seen:
                            seen.add(key)
                            rows.append((key, len(shingles), shingles.tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column) for column in zip(*rows)], ["key", "size", "shingles"])

        sets = self.docs.select("text").mapInArrow(scan, "key bigint, size bigint, shingles binary")
        return stored(sets.dropDuplicates(["key"]), "whole-sets")

    def _bases(self, shared: DataFrame) -> DataFrame:
        """For each set the base that most of its lists lead to, followed to its own base.

        Only bases of like size and signature are taken; a set without one is its own base.
        Keys fall along the way, so it ends.
        """
        sizes = self.involved.select("key", "size")
        votes = shared.groupBy("key", "lead").count()
        votes = votes.join(sizes, "key").join(
            sizes.select(F.col("key").alias("lead"), F.col("size").alias("lead_size")), "lead")
        votes = votes.where("lead_size <= 2 * size AND size <= 2 * lead_size")
        chosen = votes.groupBy("key").agg(F.max_by(
            "lead", F.struct("count", -F.col("lead"))).alias("base"))
        chosen = self._kept(chosen.where("key <> base").toDF("a", "b"), self.involved, "signature",
                            lambda size_a, size_b, a, b: np.divide(*_differing(a, b)) <= _ALIKE)
        bases = stored(sizes.join(chosen.toDF("key", "base"), "key", "left").select(
            "key", F.coalesce("base", "key").alias("base")), "bases")
        while True:
            above = bases.select(F.col("key").alias("base"), F.col("base").alias("next"))
            jumped = stored(bases.join(above, "base").select(
                "key", F.col("next").alias("base"), (F.col("next") != F.col("base")).alias("moved")),
                "bases")
            bases = jumped.select("key", "base")
            if jumped.where("moved").isEmpty():
                return bases.join(sizes, "key")

    def _differences(self, variants: DataFrame, whole: DataFrame, order) -> DataFrame:
        """Each set's differences from its base, those outside the base and rare ones first.

        ``linked`` tells whether it links with the base.  ``short`` and ``long`` are how
        many leading differences must be indexed to meet a variant with more, or with
        fewer, differences.
        """
        apart, ratio = self.apart, 100 / self.percent
        mine = whole.select("key", "shingles")
        base = whole.select(F.col("key").alias("base"), F.col("shingles").alias("of_base"))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for key, base, size, mine, other in zip(*(c.to_pylist() for c in batch.columns)):
                    mine, other = np.frombuffer(mine, np.uint64), np.frombuffer(other, np.uint64)
                    own = np.setdiff1d(mine, other, assume_unique=True)
                    lost = np.setdiff1d(other, mine, assume_unique=True)
                    count = len(own) + len(lost)
                    linked = count <= apart * (size + len(other)) + 1e-9
                    least = count - apart * size * (1 + ratio) / 2
                    if linked:  # then a partner of interest is one that the base lacks
                        least = max(least, (count + apart * (len(other) - size)) / 2)
                    short = count - max(1, int(np.ceil(least - 1e-9))) + 1
                    long = count - max(1, int(np.ceil(count - apart * size * (1 + ratio) - 1e-9))) + 1
                    ranked = np.concatenate([order.value.rarest(own, None), order.value.rarest(lost, None)])
                    rows.append((key, base, size, count, linked, min(short, count), min(long, count),
                                 ranked[:max(short, long)].view(np.int64)))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column) for column in zip(*rows)],
                        ["key", "base", "size", "count", "linked", "short", "long", "differences"])

        return (variants.join(mine, "key").join(base, "base")
                .select("key", "base", "size", "shingles", "of_base")
                .mapInArrow(compare, "key bigint, base bigint, size bigint, count bigint, "
                                     "linked boolean, short bigint, long bigint, "
                                     "differences array<bigint>"))

    def _sizes_fit(self, a: Column, b: Column) -> Column:
        return (100 * a >= self.percent * b) & (100 * b >= self.percent * a)

    def _variant_pairs(self, diffs: DataFrame) -> DataFrame:
        """Variants of one base that may link though the base doesn't connect them."""
        def side(length: str, mark: str) -> DataFrame:
            first = F.slice("differences", 1, F.col(length).cast("int"))
            return diffs.select(
                "base", F.explode(first).alias("token"), F.struct("count", "key").alias(mark),
                F.col("size").alias(f"size_{mark}"), F.col("linked").alias(f"linked_{mark}"))

        met = side("short", "a").join(side("long", "b"), ["base", "token"])
        return met.where((F.col("a") < F.col("b")) & ~(F.col("linked_a") & F.col("linked_b"))
                         & self._sizes_fit(F.col("size_a"), F.col("size_b"))).select(
            F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b"))

    def _other_pairs(self, shared: DataFrame, bases: DataFrame) -> DataFrame:
        """Sets of different bases that meet in a list."""
        entries = shared.join(bases, "key")
        mixed = entries.groupBy("token").agg(F.min("base").alias("low"), F.max("base").alias("high"))
        entries = entries.join(mixed.where("low < high").select("token"), "token")
        a = entries.select("token", F.col("key").alias("a"), F.col("base").alias("base_a"),
                           F.col("size").alias("size_a"))
        b = entries.select("token", F.col("key").alias("b"), F.col("base").alias("base_b"),
                           F.col("size").alias("size_b"))
        return a.join(b, "token").where(
            (F.col("a") < F.col("b")) & (F.col("base_a") != F.col("base_b"))
            & self._sizes_fit(F.col("size_a"), F.col("size_b"))).select("a", "b")

    @staticmethod
    def _kept(pairs: DataFrame, sets: DataFrame, column: str, test) -> DataFrame:
        """The distinct pairs a and b for which ``test(size_a, size_b, a's column, b's)``."""
        pairs = pairs.distinct()
        for end in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("key").alias(end), F.col("size").alias(f"size_{end}"),
                                           F.col(column).alias(f"set_{end}")), end)

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = [c.to_pylist() for c in batch.columns[2:]]
                passed = pa.array([bool(test(*row)) for row in zip(*columns)], pa.bool_())
                yield batch.select(["a", "b"]).filter(passed)

        return pairs.select("a", "b", "size_a", "size_b", "set_a", "set_b").mapInArrow(
            keep, "a bigint, b bigint")

    def _possible(self, pairs: DataFrame) -> DataFrame:
        """Pairs whose signatures don't rule out a link."""
        apart = self.apart
        return self._kept(pairs, self.involved, "signature", lambda size_a, size_b, a, b:
                          _differing(a, b)[0] <= apart * (size_a + size_b) + 1e-9)

    def _linked(self, pairs: DataFrame, whole: DataFrame) -> DataFrame:
        """Pairs whose whole sets overlap enough."""
        percent = self.percent

        def linked(size_a, size_b, set_a, set_b) -> bool:
            common = len(np.intersect1d(np.frombuffer(set_a, np.uint64),
                                        np.frombuffer(set_b, np.uint64), assume_unique=True))
            return 100 * common >= percent * (size_a + size_b - common)

        return self._kept(pairs, whole, "shingles", linked)

    def _labelled(self, sets: DataFrame, found: DataFrame) -> DataFrame:
        """Each document with the smallest id of its component."""
        groups = found.join(self.involved.select(F.col("key").alias("node"), "hash", "size"), "node")
        grouped = sets.join(groups.select("hash", "size", "component"), ["hash", "size"], "left")
        group = F.when(F.col("size") > 0, F.struct(
            F.coalesce("component", "hash").alias("id"),
            F.when(F.col("component").isNull(), F.col("size")).alias("size")))
        #: A group can hold a large share of all documents, so its rows are dealt into parts.
        parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        grouped = stored(grouped.select("doc_id", "size", F.to_json(group).alias("group"), F.pmod(
            F.xxhash64("doc_id"), F.lit(parts)).alias("part")), "set-groups")
        lowest = stored(grouped.where("group IS NOT NULL").groupBy("group", "part").agg(
            F.min("doc_id").alias("low"), F.count("*").alias("docs")), "group-parts")
        smallest = lowest.groupBy("group").agg(
            F.min("low").alias("component_id"), F.sum("docs").alias("docs")).where("docs > 1")
        smallest = lowest.select("group", "part").join(smallest.drop("docs"), "group")
        return grouped.join(smallest, ["group", "part"], "left").select(
            "doc_id", F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS,
                      percent: int = THRESHOLD) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by ``percent`` or more.

    Returns per row of ``docs``: doc_id, n_shingles and component_id, the smallest doc_id
    that can be reached over links.  A text with fewer words is one shingle.  Null and
    empty texts have no shingles and link with nothing, not even each other.  Null ids
    are never the smallest of a component that has others.  Other columns are ignored.  An
    empty table gives no rows.
    """
    return SimilarityJoin(docs, words, percent).run()


def without_near_copies(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    Ids must be unique and not null.  Texts without words are all kept.
    """
    found = similar_documents(docs, words, percent)
    dropped = found.where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])
