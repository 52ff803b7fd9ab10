"""Token ids of a corpus as binary blocks, with Elias-Fano coded document boundaries.

Documents are encoded in id order.  A block is one Parquet row: the concatenated ids of
many documents as little-endian integers, and where each document starts.  The starts
only grow, so they are stored in about two bits each beyond their low bits, together with
sampled positions that find any single start without decoding the others.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteorank.llm.steps import InUse, split_units, text_groups

BLOCK_TOKENS = 1 << 21
CACHED_PIECES = 400_000

BLOCK_SCHEMA = ("part int, block int, doc_ids array<bigint>, n_tokens bigint, id_bytes int, "
                "starts binary, ids binary")
_SAMPLE = 256


def encode_starts(values: np.ndarray) -> bytes:
    """Code a non-decreasing sequence of non-negative integers by Elias and Fano."""
    count, top = len(values), int(values[-1]) if len(values) else 0
    low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
    values = values.astype(np.int64)
    ones = (values >> low_bits) + np.arange(count)
    high = np.zeros((int(ones[-1]) // 8 + 1 if count else 0) * 8, np.uint8)
    high[ones] = 1
    low = (values[:, None] >> np.arange(low_bits)) & 1
    samples = ones[::_SAMPLE].astype("<u4")
    header = np.array([count, low_bits, len(samples)], "<u4")
    return b"".join([header.tobytes(), samples.tobytes(),
                     np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                     np.packbits(high, bitorder="little").tobytes()])


class Starts:
    """Read access to a coded sequence: one value by its index, or all of them."""

    def __init__(self, data: bytes):
        self.count, self.low_bits, sampled = map(int, np.frombuffer(data, "<u4", 3))
        self._samples = np.frombuffer(data, "<u4", sampled, 12)
        low_at = 12 + 4 * sampled
        high_at = low_at + (self.count * self.low_bits + 7) // 8
        self._low = np.frombuffer(data, np.uint8, high_at - low_at, low_at)
        self._high = np.frombuffer(data, np.uint8, offset=high_at)

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self.count:
            raise IndexError(index)
        byte, left = int(self._samples[index // _SAMPLE]) // 8, index % _SAMPLE
        left += int(np.unpackbits(self._high[byte:byte + 1], bitorder="little")
                    [:int(self._samples[index // _SAMPLE]) % 8].sum())
        while True:
            ones = np.flatnonzero(np.unpackbits(self._high[byte:byte + 64], bitorder="little"))
            if left < len(ones):
                high = byte * 8 + int(ones[left]) - index
                break
            byte, left = byte + 64, left - len(ones)
        first = index * self.low_bits
        bits = np.unpackbits(self._low[first // 8:(first + self.low_bits + 7) // 8],
                             bitorder="little")[first % 8:first % 8 + self.low_bits]
        return (high << self.low_bits) | int(bits @ (1 << np.arange(self.low_bits)))

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        bits = np.unpackbits(self._low, bitorder="little")[:self.count * self.low_bits]
        low = bits.reshape(self.count, self.low_bits) @ (1 << np.arange(self.low_bits))
        return ((ones - np.arange(self.count)) << self.low_bits) | low.astype(np.int64)


class _Encoder:
    """Whole texts to ids, encoding each distinct piece between spaces once."""

    def __init__(self, tokenizer_file: str, dtype: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kind = {"<u2": "H", "<u4": "I"}[dtype]
        self.dtype = dtype
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.known = InUse(CACHED_PIECES)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = [split_units(text) for text in texts]
        new = self.known.missing(set(chain.from_iterable(units[1:] for units in split)))
        self._learn(new)
        find = self.known.values.__getitem__
        for head, units in zip(self._ids([units[0] for units in split]), split):
            yield head + b"".join(map(find, units[1:]))

    def _learn(self, units: list[str]) -> None:
        """Encode units with a space before each, many to a text.

        Between visible characters a unit begins with the only token that starts with a
        space, so the ids can be told apart again.
        """
        plain, other = [], []
        for unit in units:
            visible = unit and " " not in unit and not unit[0].isspace() and not unit[-1].isspace()
            (plain if visible else other).append(unit)
        texts = [f" {' '.join(plain[i:i + 500])}" for i in range(0, len(plain), 500)]
        ids = np.frombuffer(b"".join(self._ids(texts)), self.dtype)
        starts = np.flatnonzero(self.opens[ids]) * ids.itemsize
        if len(starts) == len(plain):
            ends = np.append(starts[1:], ids.nbytes).tolist()
            parts = map(ids.tobytes().__getitem__, map(slice, starts.tolist(), ends))
            self.known.values.update(zip(plain, parts))
            units = other
        self.known.values.update(zip(units, self._ids([f" {unit}" for unit in units])))

    def _ids(self, pieces: list[str]) -> Iterator[bytes]:
        for encoded in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False):
            yield array(self.kind, encoded.ids).tobytes()


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, dtype: str) -> _Encoder:
    """One encoder for all tasks that a worker process runs."""
    return _Encoder(tokenizer_file, dtype)


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` to it, and write the blocks to ``path``.

    ``tokenizer_file`` is a byte-level BPE file, readable on every executor.  A null text
    counts as empty and is just its end id.  Null ids come first; rows with equal ids
    stay separate documents in no fixed order.  An empty table writes no blocks.
    """
    largest = max(end_id, Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1)
    dtype = "<u2" if largest < 1 << 16 else "<u4"
    width = np.dtype(dtype).itemsize

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file, dtype)
        end = np.array([end_id], dtype).tobytes()
        doc_ids, texts, length, number, part = [], [], 0, 0, 0

        def block() -> pa.RecordBatch:
            sizes = [len(t) // width for t in texts]
            starts = np.concatenate([[0], np.cumsum(sizes[:-1], dtype=np.int64)])
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "n_tokens": [sum(sizes)], "id_bytes": pa.array([width], pa.int32()),
                "starts": [encode_starts(starts)], "ids": [b"".join(texts)]})

        for batch in batches:
            encoded = chain.from_iterable(map(encoder.encode, text_groups(batch.column(1))))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded):
                part = batch.column(2)[0].as_py()
                doc_ids.append(doc_id)
                texts.append(ids + end)
                length += len(texts[-1]) // width
                if length >= BLOCK_TOKENS:
                    yield block()
                    doc_ids, texts, length, number = [], [], 0, number + 1
        if texts:
            yield block()

    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .withColumn("part", F.spark_partition_id())
     .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the blocks in ``path``: doc_id, start (ids of all documents before
    it), n_tokens, and ids_crc32, the checksum of its ids as 32-bit integers."""
    blocks = spark.read.parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                starts = np.append(Starts(row["starts"]).all(), len(ids))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(row["doc_ids"]), pa.int32()),
                    "block": pa.array([row["block"]] * len(row["doc_ids"]), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "within": starts[:-1], "n_tokens": np.diff(starts),
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, starts[1:])]})

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    places = blocks.select(
        "part", "block", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("offset")
    ).join(parts, "part")
    found = blocks.mapInArrow(documents, "part int, block int, doc_id bigint, within bigint, "
                                         "n_tokens bigint, ids_crc32 bigint")
    return found.join(places, ["part", "block"]).select(
        "doc_id", (F.col("part_start") + F.col("offset") + F.col("within")).alias("start"),
        "n_tokens", "ids_crc32")
