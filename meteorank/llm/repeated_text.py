"""Long passages that documents repeat from each other, found by a compacted De Bruijn graph.

Every run of ``words`` consecutive words is an edge between its first and its last
``words - 1`` words, its nodes.  A node branches if what stands before or after it
differs anywhere in the corpus, the ends of texts included.  A path of repeated nodes
that don't branch inside therefore stands whole in every document that has any edge of
it, so one row per path and document replaces one per edge.

Documents are grouped into blocks.  A block asks about each of its nodes once, in packed
rows that are dealt by node, and gets one byte per node back; a passage that very many
documents share costs one entry per block.  Paths are then joined by a checksum of their
words at their place in each document, so that equal paths are equal texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteorank.llm.steps import stored
from meteorank.llm.words import alphabet, grams, mix, text_words

BLOCK_BYTES = 8 << 20
#: Nodes that one task compares at a time.
BUCKET_NODES = 4 << 20
SEPARATORS = b"\t\n\x0b\x0c\r "
_WEIGHTS = alphabet(SEPARATORS, fold_case=False)

UNIQUE, PASSING, BRANCHING = 0, 1, 2


class _Nodes:
    """The nodes of a block's texts, in text order and as sorted distinct keys."""

    def __init__(self, texts: pa.Array, length: int, buckets: int):
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for *_, words in text_words(texts, _WEIGHTS):
            hashes.append(words.hashes)
            counts.append(words.counts)
        self.n_words = np.concatenate(counts)
        words = np.concatenate(hashes)
        ends = np.cumsum(self.n_words)
        #: Node i of a text starts at its word i; places count through all texts.
        per_text = np.maximum(self.n_words - length + 1, 0)
        self.first = np.concatenate([[0], np.cumsum(per_text)])
        place = np.arange(per_text.sum()) + np.repeat(ends - self.n_words - self.first[:-1], per_text)
        is_first = np.zeros(len(place), bool)
        is_first[self.first[:-1][per_text > 0]] = True
        is_last = np.roll(is_first, -1)
        key = grams(words, length)[place] if len(place) else words[:0]
        before = np.where(is_first, np.uint64(1), words[place - 1])
        after = np.where(is_last, np.uint64(2), words[np.minimum(place + length, len(words) - 1)])
        context = (mix(before * np.uint64(3) + mix(after)) >> np.uint64(33)).astype(np.uint32)

        # The high half of a key chooses its bucket, the low half tells it from others there.
        bucket = (key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        key = bucket << np.uint64(32) | key & np.uint64(0xFFFFFFFF)
        order = np.argsort(key)
        key, context = key[order], context[order]
        new = np.diff(key, prepend=key[:1] ^ np.uint64(1)) != 0
        starts = np.flatnonzero(new)
        self.keys = key[starts]
        self.number = np.empty(len(order), np.int64)
        self.number[order] = np.cumsum(new) - 1
        if len(starts):
            low, high = (f.reduceat(context, starts) for f in (np.minimum, np.maximum))
            repeated = np.diff(starts, append=len(key)) > 1
            # Bit 0 says whether the block repeats the node; context 0 that it branches.
            context = np.where(low == high, np.maximum(low, 1), 0).astype(np.uint32) << 1 | repeated
        self.contexts = context.astype("<u4")

    def rows(self, block: int) -> Iterator[dict]:
        """One packed row per bucket."""
        buckets = (self.keys >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(buckets, prepend=-1))
        for low, high in zip(cuts, np.append(cuts[1:], len(buckets))):
            yield {"bucket": int(buckets[low]), "block": block,
                   "keys": _pack(self.keys[low:high].astype("<u4")),
                   "contexts": self.contexts[low:high].tobytes()}


def _pack(keys: np.ndarray) -> bytes:
    """Growing integers as steps, byte by byte, which compress well."""
    return np.diff(keys, prepend=keys[:1] * 0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()
    return np.cumsum(steps, dtype=np.uint32)


def _states(keys: list[np.ndarray], contexts: list[np.ndarray]) -> np.ndarray:
    """Whether each entry's node is unique, repeated, or repeated and branching."""
    key, context = np.concatenate(keys), np.concatenate(contexts)
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0]))
    size = np.diff(starts, append=len(key))
    low, high = (f.reduceat(context[order] >> 1, starts) for f in (np.minimum, np.maximum))
    once = (size == 1) & (context[order][starts] & 1 == 0)
    state = np.where(once, UNIQUE, np.where((low != high) | (low == 0), BRANCHING, PASSING))
    found = np.empty(len(key), np.uint8)
    found[order] = np.repeat(state, size)
    return found


def _paths(nodes: _Nodes, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first node, last node) of every path of repeated edges, as places in all texts."""
    state = states[nodes.number]
    edge = (state[:-1] != UNIQUE) & (state[1:] != UNIQUE)
    inner = nodes.first[1:-1]
    edge[inner[(inner > 0) & (inner < len(state))] - 1] = False
    open_here = edge & ~(np.append(False, edge[:-1]) & (state[:-1] == PASSING))
    close_here = edge & ~(np.append(edge[1:], False) & (state[1:] == PASSING))
    return np.flatnonzero(open_here), np.flatnonzero(close_here) + 1


def _versions(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"))


def _text_array(table: pa.Table) -> pa.Array:
    return table.column("text").combine_chunks()


def repeated_paths(docs: DataFrame, words: int = 13) -> DataFrame:
    """(doc_id, version, path, first_word, n_words) for every path of the compacted graph in
    every document.  ``path`` is the checksum of its words, and ``version`` a hash of the
    text, which tells rows with equal ids apart.

    Words are runs without white space, compared as they are.  Every stretch of ``words``
    words that stands in two places lies in a path; a few paths stand in one place only.
    """
    length = words - 1
    texts = _versions(docs)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = size // BLOCK_BYTES + 1, size // (4 * BUCKET_NODES) + 1
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))

    def ask(table: pa.Table) -> pa.Table:
        nodes = _Nodes(_text_array(table), length, buckets)
        return pa.Table.from_pylist(list(nodes.rows(table.column("block")[0].as_py())), asked)

    def answer(table: pa.Table) -> pa.Table:
        keys = [_unpack(data.as_py()) for data in table.column("keys")]
        states = _states(keys, [np.frombuffer(c.as_py(), "<u4") for c in table.column("contexts")])
        parts = np.split(states, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table([table.column("bucket"), table.column("block"),
                         pa.array([part.tobytes() for part in parts], pa.binary())], answered)

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"doc_id": [], "version": [], "path": [], "first_word": [], "n_words": []}
        if len(right):
            nodes = _Nodes(_text_array(left), length, buckets)
            states = np.frombuffer(b"".join(right.sort_by("bucket").column("states").to_pylist()), np.uint8)
            first, last = _paths(nodes, states)
            doc = np.searchsorted(nodes.first, first, "right") - 1
            first, last, now, split = first - nodes.first[doc], last - nodes.first[doc], -1, []
            for i, a, b in zip(doc.tolist(), first.tolist(), last.tolist()):
                if i != now:
                    now, doc_id = i, left.column("doc_id")[i].as_py()
                    version = left.column("version")[i].as_py()
                    split = left.column("text")[i].as_py().encode().split()
                found["doc_id"].append(doc_id)
                found["version"].append(version)
                found["path"].append(blake2b(b" ".join(split[a:b + length]), digest_size=16).digest())
                found["first_word"].append(a)
                found["n_words"].append(b + length - a)
        return pa.Table.from_pydict(found, paths)

    asked = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()),
                       ("contexts", pa.binary())])
    answered = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("states", pa.binary())])
    paths = pa.schema([("doc_id", pa.int64()), ("version", pa.int64()), ("path", pa.binary()),
                       ("first_word", pa.int64()), ("n_words", pa.int64())])
    answers = (dealt.groupBy("block")
               .applyInArrow(ask, "bucket long, block long, keys binary, contexts binary")
               .groupBy("bucket").applyInArrow(answer, "bucket long, block long, states binary"))
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        find, "doc_id long, version long, path binary, first_word long, n_words long")


def without_repeats(docs: DataFrame, words: int = 13) -> DataFrame:
    """Remove passages that a document with a smaller id has too.

    A word goes if ``words`` consecutive words around it stand in such a document.
    Returns doc_id, text (what is left, joined by single spaces), n_words and n_removed.
    Null texts count as empty.  Rows with equal ids don't remove from each other; null ids
    come before all others.  An empty table gives no rows.
    """
    paths = stored(repeated_paths(docs, words), "repeated-paths")
    # Only a path's first document keeps it, so only that one needs to hear of it.
    owners = paths.groupBy("path").agg(F.min(F.struct("doc_id")).alias("owner")).select(
        F.col("owner.doc_id").alias("doc_id"), "path")
    owned = owners.groupBy("doc_id").agg(F.collect_list("path").alias("owned"))
    spans = paths.groupBy("doc_id", "version").agg(F.collect_list(F.struct("path", "first_word", "n_words"))
                                        .alias("spans"))
    removed = spans.alias("s").join(owned.alias("o"), F.expr("s.doc_id <=> o.doc_id"), "left").select(
        "s.doc_id", "s.version", F.expr("""transform(filter(spans, s -> not array_contains(
            coalesce(owned, array()), s.path)), s -> struct(s.first_word, s.n_words))""").alias("removed"))
    rows = _versions(docs).alias("d").join(
        removed.alias("r"), F.expr("d.doc_id <=> r.doc_id and d.version = r.version"), "left").select(
        "d.doc_id", "text", "removed")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, gone = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2)):
                split = text.as_py().encode().split()
                keep = np.ones(len(split), bool)
                for span in spans.as_py() or ():
                    keep[span["first_word"]:span["first_word"] + span["n_words"]] = False
                texts.append(b" ".join(split if keep.all() else
                                       [split[i] for i in np.flatnonzero(keep)]).decode())
                counts.append(len(split))
                gone.append(len(split) - int(keep.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                 pa.array(gone, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return rows.mapInArrow(clean, "doc_id long, text string, n_words long, n_removed long")
