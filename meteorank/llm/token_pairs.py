"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

Where a token of each tokenizer ends at the same byte, the two are linked.  Documents are
indexed in blocks.  For every pair of linked ids a block keeps bitmaps of its documents,
of which only the 64-bit words with a document are stored: bit planes that together hold
how often each document links the pair.  Counting set bits gives the pair's documents and
links.  Only these counts leave the block; the pair's corpus-wide scores come back to it
and reach the documents through the same bitmaps.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meteorank.llm.steps import InUse, split_units, stored, text_groups

BLOCK_CHARS = 1 << 22
CACHED_UNITS = 250_000

INDEX_SCHEMA = """
  doc_ids array<bigint>, n_a array<bigint>, n_b array<bigint>, n_links array<bigint>,
  groups_sha256 array<string>, pairs array<bigint>, pair_docs array<bigint>,
  pair_links array<bigint>, planes array<struct<pair:binary, place:binary, word:binary>>"""

def byte_level_tokens(tokenizer_file: str) -> dict[int, bytes]:
    """The bytes of each id of a byte-level vocabulary, which writes them as visible characters."""
    visible = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()
            if all(c in byte_of for c in token)}


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a vocabulary that writes spaces as U+2581."""
    return [bytes([int(piece[3:-1], 16)]) if pieces.is_byte(i) else
            piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]


class _Aligner:
    """Aligned tokens of units, each encoded once while it stays in use."""

    def __init__(self, byte_file: str, piece_file: str):
        self.tokenizer = Tokenizer.from_file(byte_file)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = SentencePieceProcessor(model_file=piece_file)
        known = byte_level_tokens(byte_file)
        self.bytes_a = [known.get(i, b"") for i in range(max(known) + 1)]
        self.bytes_b = piece_tokens(self.pieces)
        ids = [*range(len(self.bytes_a))] * 2 + [*range(len(self.bytes_b))] * 2
        ends = ([","] * len(self.bytes_a) + ["|"] * len(self.bytes_a)
                + [","] * len(self.bytes_b) + [";"] * len(self.bytes_b))
        #: Each id as text with what follows it: A within and at the end of a group, then B.
        self.written = np.array([f"{i}{end}" for i, end in zip(ids, ends)], object)
        self.size_a = np.array([*map(len, self.bytes_a)])
        self.size_b = np.array([*map(len, self.bytes_b)])
        self.known = InUse(CACHED_UNITS)

    def aligned(self, units: list[str]) -> list[tuple | None]:
        """Per distinct unit (A tokens, B tokens, linked pairs as 64-bit integers, groups as
        text), or None where the tokens' bytes aren't the unit's."""
        new = self.known.missing(units)
        for low in range(0, len(new), 20_000):
            self._align(new[low:low + 20_000])
        return list(map(self.known.values.__getitem__, units))

    def _align(self, units: list[str]) -> None:
        texts = [f" {unit}" for unit in units]
        ids_a = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids_b = self.pieces.encode(units, num_threads=1)
        for i, (text, a, b) in enumerate(zip(map(str.encode, texts), ids_a, ids_b)):
            if (b"".join(map(self.bytes_b.__getitem__, b)) != text
                    or b"".join(map(self.bytes_a.__getitem__, a)) != text):
                self.known.values[units[i]], ids_a[i], ids_b[i] = None, [], []
        n_a, n_b = list(map(len, ids_a)), list(map(len, ids_b))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        # All units end at common bytes, so one running sum serves them all.
        end_a, end_b = self.size_a[a].cumsum(), self.size_b[b].cumsum()
        at = np.searchsorted(end_a, end_b)
        shared = end_a[at] == end_b
        to_a, to_b = at[shared], np.flatnonzero(shared)
        pairs = (a[to_a] << 32 | b[to_b]).tobytes()
        n_groups = np.searchsorted(to_b, np.cumsum([0, *n_b]))

        # A group's A ids are written before its B ids.
        last_a = np.isin(np.arange(len(a)), to_a)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(shared) - shared
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + np.append(0, to_b + 1)[group_a]] = self.written[
            a + last_a * len(self.bytes_a)]
        written[np.arange(len(b)) + to_a[group_b] + 1] = self.written[
            2 * len(self.bytes_a) + b + shared * len(self.bytes_b)]
        written, start = written.tolist(), 0
        for unit, x, y, low, high in zip(units, n_a, n_b, n_groups[:-1].tolist(), n_groups[1:].tolist()):
            if x:
                self.known.values[unit] = x, y, pairs[8 * low:8 * high], "".join(written[start:start + x + y])
            start += x + y


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> _Aligner:
    """One aligner for all tasks that a worker process runs."""
    return _Aligner(byte_file, piece_file)


def _planes(owner: np.ndarray, doc: np.ndarray, times: np.ndarray) -> list[dict]:
    """Bit planes of how ``times`` each document links each pair, by pair and document."""
    planes = []
    for bit in range(int(times.max(initial=0)).bit_length()):
        has = (times >> bit) & 1 == 1
        pair, place = owner[has], doc[has] >> 6
        first = np.flatnonzero(np.diff(pair, prepend=-1) | np.diff(place, prepend=-1))
        words = np.bitwise_or.reduceat(np.uint64(1) << (doc[has] & 63).astype(np.uint64), first)
        planes.append({"pair": pair[first].astype("<u4").tobytes(),
                       "place": place[first].astype("<u4").tobytes(),
                       "word": words.astype("<u8").tobytes()})
    return planes


def _read_plane(plane: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.frombuffer(plane["pair"], "<u4"), np.frombuffer(plane["place"], "<u4").astype(np.int64),
            np.frombuffer(plane["word"], "<u8"))


def _pair_totals(planes: list[dict], n_pairs: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and links per pair: set bits of the merged planes, and of each by its weight."""
    links, merged = np.zeros(n_pairs, np.int64), []
    for bit, plane in enumerate(planes):
        pair, place, words = _read_plane(plane)
        np.add.at(links, pair, np.bitwise_count(words).astype(np.int64) << bit)
        merged.append((pair.astype(np.int64) << 32 | place, words))
    docs = np.zeros(n_pairs, np.int64)
    if merged:
        keys, at = np.unique(np.concatenate([k for k, _ in merged]), return_inverse=True)
        union = np.zeros(len(keys), np.uint64)
        np.bitwise_or.at(union, at, np.concatenate([w for _, w in merged]))
        np.add.at(docs, keys >> 32, np.bitwise_count(union).astype(np.int64))
    return docs, links


def _index_block(aligner: _Aligner, doc_ids: list[int], texts: list[str]) -> dict:
    number: dict[str, int] = {}
    codes = [np.array([number.setdefault(unit, len(number)) for unit in split_units(text)], np.int32)
             if text else np.zeros(0, np.int32) for text in texts]
    found = aligner.aligned(list(number))
    bad = np.array([unit is None for unit in found], bool)
    if bad.any():
        codes = [units[:0] if bad[units].any() else units for units in codes]
        found = [unit or (0, 0, b"", "") for unit in found]
    sizes = np.array([(a, b, len(pairs) // 8) for a, b, pairs, _ in found], np.int64).reshape(-1, 3)
    counts = np.array([sizes[units].sum(0) for units in codes], np.int64).reshape(-1, 3)
    groups = [unit[3] for unit in found]
    digests = [sha256("".join(map(groups.__getitem__, units.tolist()))[:-1].encode()).hexdigest()
               if len(units) else "" for units in codes]

    # How often each document has each unit, then each of the unit's pairs.
    n = max(len(texts), 1)
    keys, times = np.unique(np.concatenate([units * np.int64(n) + doc for doc, units in enumerate(codes)]),
                            return_counts=True)
    unit, doc = keys // n, keys % n
    ids, local = np.unique(np.frombuffer(b"".join([u[2] for u in found]), np.int64), return_inverse=True)
    n_pairs = sizes[unit, 2]
    first = (np.cumsum(sizes[:, 2]) - sizes[:, 2])[unit] - (np.cumsum(n_pairs) - n_pairs)
    links = local[np.repeat(first, n_pairs) + np.arange(n_pairs.sum())] * n + np.repeat(doc, n_pairs)
    order = np.argsort(links, kind="stable")
    links = links[order]
    starts = np.flatnonzero(np.diff(links, prepend=-1))
    times = np.add.reduceat(np.repeat(times, n_pairs)[order], starts) if len(starts) else times[:0]
    used, owner = np.unique(links[starts] // n, return_inverse=True)
    planes = _planes(owner, links[starts] % n, times)
    pair_docs, pair_links = _pair_totals(planes, len(used))
    return {"doc_ids": doc_ids, "n_a": counts[:, 0], "n_b": counts[:, 1], "n_links": counts[:, 2],
            "groups_sha256": digests, "pairs": ids[used], "pair_docs": pair_docs,
            "pair_links": pair_links, "planes": planes}


def index_pairs(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Align and index every text; returns the stored index, a row per block of documents.

    ``byte_file`` is a byte-level BPE of the tokenizers library (A) and ``piece_file`` a
    sentencepiece BPE with byte fallback that adds a space before a text (B); every
    executor must be able to read both.  A gets the texts with that space too.  Null and
    empty texts, and texts that either tokenizer changes, have no tokens.
    """
    schema = T._parse_datatype_string(INDEX_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_file, piece_file)
        for batch in batches:
            doc_ids, done = batch.column(0).to_pylist(), 0
            for texts in text_groups(batch.column(1), BLOCK_CHARS):
                block = _index_block(aligner, doc_ids[done:done + len(texts)], texts)
                done += len(texts)
                yield pa.RecordBatch.from_pydict({k: [v] for k, v in block.items()}, arrow_schema)

    blocks = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)
    return stored(blocks.withColumn("block", F.monotonically_increasing_id()), "token-pairs")


def pair_table(index: DataFrame) -> DataFrame:
    """The alignment table: per pair of ids a and b the documents and links that hold it,
    and whether no other partner of b has more links (ties included)."""
    pairs = (index.select(F.explode(F.arrays_zip("pairs", "pair_docs", "pair_links")).alias("p"))
             .groupBy(F.col("p.pairs").alias("pair"))
             .agg(F.sum("p.pair_docs").alias("n_docs"), F.sum("p.pair_links").alias("n_links")))
    b = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    table = stored(pairs.select("pair", F.shiftright("pair", 32).cast("int").alias("a"),
                                b.cast("int").alias("b"), "n_docs", "n_links"), "pair-counts")
    most = table.groupBy("b").agg(F.max("n_links").alias("most"))
    return table.join(most, "b").select(
        "pair", "a", "b", "n_docs", "n_links", (F.col("n_links") == F.col("most")).alias("is_best"))


def document_scores(index: DataFrame, table: DataFrame) -> DataFrame:
    """Per document: n_a and n_b tokens, n_groups, n_links, n_best (links whose pair is the
    best of its b), count_sum (corpus-wide links of each link's pair) and groups_sha256.

    The last is the checksum of the groups between shared ends, ``a1,a2|b1;a3|b2,b3``, and
    empty for a text without tokens.  Rows with equal ids stay separate.
    """
    scores = (index.select("block", F.posexplode("pairs").alias("at", "pair"))
              .join(table.select("pair", "n_links", "is_best"), "pair")
              .groupBy("block").agg(F.sort_array(F.collect_list(
                  F.struct("at", "n_links", "is_best"))).alias("scores"))
              .select("block", F.col("scores.n_links").alias("counts"),
                      F.col("scores.is_best").alias("best")))
    blocks = index.join(scores, "block", "left").select(
        "doc_ids", "n_a", "n_b", "n_links", "groups_sha256", "planes", "counts", "best")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, n_a, n_b, n_links, digests, planes, counts, best = (
                    column[i] for column in batch.columns)
                totals = np.zeros((2, len(ids) + 64), np.int64)
                if counts.is_valid:
                    weights = np.stack([best.values.to_numpy(zero_copy_only=False).astype(np.int64),
                                        counts.values.to_numpy()])
                for bit, plane in enumerate(planes.as_py()):
                    pair, place, words = _read_plane(plane)
                    entry, at = np.nonzero(np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1,
                                                         bitorder="little"))
                    for total, weight in zip(totals, weights):
                        np.add.at(total, place[entry] * 64 + at, weight[pair[entry]] << bit)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, n_a.values, n_b.values, n_links.values, n_links.values,
                     *map(pa.array, totals[:, :len(ids)]), digests.values], names)

    schema = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
              "n_best bigint, count_sum bigint, groups_sha256 string")
    names = [field.split()[0] for field in schema.split(", ")]
    return blocks.mapInArrow(run, schema)
