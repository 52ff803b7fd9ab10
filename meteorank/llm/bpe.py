"""Byte-pair encoding and decoding by segment trees over the ranks of adjacent pairs.

A word's adjacent pairs are the leaves of a tree whose inner nodes hold the lowest rank
below them.  The root names the leftmost lowest-rank pair; merging it changes two
neighbouring leaves, and only their paths to the root are updated.  Words of similar
length are merged together, one tree per row of an array.  Each distinct word of a task
is encoded once while it stays in a bounded cache.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from meteorank.llm.steps import InUse, text_groups, text_results

CACHED_CHUNKS = 300_000
WORD_END = "</w>"
#: How the tokenizer splits lower-cased text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

_NONE = np.int64(1) << 40


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where it is printable,
    else the next free character from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters, spare = {b: chr(b) for b in plain}, 256
    for byte in range(256):
        if byte not in letters:
            letters[byte], spare = chr(spare), spare + 1
    return [letters[b] for b in range(256)]


class WordEncoder:
    """The vocabulary of a tokenizer file with word ends, and its merges by rank."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + WORD_END] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 20 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair; a missing side (-1) or unknown pair has none."""
        keys = (left << 20) | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where((left >= 0) & (right >= 0) & (self._keys[at] == keys),
                        self._ranks[at], _NONE)

    def encode(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each non-empty word."""
        out: list = [None] * len(words)
        sizes = np.array([len(w) for w in words], np.int64)
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            step = max(1, (1 << 18) // width)
            for i in range(0, len(rows), step):
                some = rows[i:i + step]
                symbols = self._merge([words[r] for r in some], sizes[some], width)
                for r, ids in zip(some.tolist(), symbols):
                    out[r] = ids[ids >= 0]
        return out

    def _merge(self, words: list[bytes], sizes: np.ndarray, width: int) -> np.ndarray:
        count, place = len(words), np.arange(width)
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)
        raw = raw.reshape(count, width)
        ids = np.where(place < sizes[:, None], self.inner[raw], -1)
        rows = np.arange(count)
        ids[rows, sizes - 1] = self.final[raw[rows, sizes - 1]]
        following = np.tile(place + 1, (count, 1))
        previous = np.tile(place - 1, (count, 1))
        #: Leaf i holds the rank of the pair that begins at i, followed by i itself, so
        #: the smallest value is the leftmost pair of the lowest rank.
        bits = width.bit_length()
        tree = np.empty((count, 2 * width), np.int64)
        right = np.concatenate([ids[:, 1:], np.full((count, 1), -1)], axis=1)
        tree[:, width:] = (self._rank(ids, right) << bits) | place
        for level in range(bits - 2, -1, -1):
            low = 1 << level
            tree[:, low:2 * low] = np.minimum(tree[:, 2 * low:4 * low:2],
                                              tree[:, 2 * low + 1:4 * low:2])

        live = rows[tree[:, 1] < _NONE << bits]
        while len(live):
            best = tree[live, 1]
            at = best & ((1 << bits) - 1)
            gone = following[live, at]
            after = following[live, gone]
            before = previous[live, at]
            ids[live, at] = self._merged[best >> bits]
            ids[live, gone] = -1
            following[live, at] = after
            inside = after < width
            previous[live[inside], after[inside]] = at[inside]
            next_ids = np.where(inside, ids[live, np.minimum(after, width - 1)], -1)
            left_ids = np.where(before >= 0, ids[live, np.maximum(before, 0)], -1)
            self._update(tree, live, gone, np.full(len(live), _NONE), width, bits)
            self._update(tree, live, at, self._rank(ids[live, at], next_ids), width, bits)
            has_left = before >= 0
            self._update(tree, live[has_left], before[has_left],
                         self._rank(left_ids, ids[live, at])[has_left], width, bits)
            live = live[tree[live, 1] < _NONE << bits]
        return ids

    @staticmethod
    def _update(tree, rows, at, ranks, width, bits) -> None:
        node = at + width
        tree[rows, node] = (ranks << bits) | at
        while len(node) and node[0] > 1:
            node >>= 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])


class TextCoder:
    """Ids and decoded tokens of whole texts."""

    def __init__(self, tokenizer_file: str):
        self.encoder = WordEncoder(tokenizer_file)
        self.marks = regex.compile("|".join(map(regex.escape, self.encoder.special)) or r"(?!)")
        #: Per stretch between spaces: its ids and its tokens, each followed by a space, and
        #: how many they are.
        self.known = InUse(CACHED_CHUNKS)

    def decode(self, ids) -> str:
        """The tokens of ``ids``, separated by spaces."""
        return " ".join(map(self.encoder.tokens.__getitem__, ids))

    def _words(self, chunk: str) -> list:
        """Byte strings of the chunk's words, and ids of the special tokens it spells out."""
        if chunk.isascii() and chunk.isalpha() and not self.marks.search(chunk):
            return [chunk.lower().encode()]
        out, start = [], 0
        for mark in [*self.marks.finditer(chunk), None]:
            plain = unicodedata.normalize("NFC", chunk[start:mark.start() if mark else None])
            out += [w.encode() for w in WORDS.findall(plain.replace("Σ", "σ").lower())]
            if mark:
                out.append(self.encoder.special[mark[0]])
                start = mark.end()
        return out

    def _learn(self, chunks: list[str]) -> None:
        split = [self._words(chunk) for chunk in chunks]
        words = list({w for parts in split for w in parts if isinstance(w, bytes)})
        spelled = {w: self._spell(i.tolist()) for w, i in zip(words, self.encoder.encode(words))}
        spelled |= {i: self._spell([i]) for i in self.encoder.special.values()}
        for chunk, parts in zip(chunks, split):
            found = [spelled[part] for part in parts]
            self.known.values[chunk] = found[0] if len(found) == 1 else (
                "".join([f[0] for f in found]), "".join([f[1] for f in found]), sum(f[2] for f in found))

    def _spell(self, ids: list[int]) -> tuple[str, str, int]:
        return f"{' '.join(map(str, ids))} ", f"{self.decode(ids)} ", len(ids)

    def code(self, texts: list[str]) -> Iterator[tuple[str, str, int]]:
        """Each text's ids and its decoded tokens, both joined by spaces, and their count."""
        split = [text.split(" ") for text in texts]
        self._learn(self.known.missing(set(chain.from_iterable(split))))
        for chunks in split:
            ids, tokens, counts = zip(*map(self.known.values.__getitem__, chunks))
            yield "".join(ids)[:-1], "".join(tokens)[:-1], sum(counts)


@lru_cache(maxsize=1)
def _coder(tokenizer_file: str) -> TextCoder:
    """One coder for all tasks that a worker process runs."""
    return TextCoder(tokenizer_file)


def coded(docs: DataFrame, tokenizer_file: str, texts: bool = False) -> DataFrame:
    """Encode every text and decode its ids again.

    Adds to ``row`` (all columns of ``docs``): n_tokens, ids_sha256 of the decimal ids
    joined by spaces, decoded_sha256, and with ``texts`` the ids themselves and decoded.
    A null or empty text has no tokens and decodes to an empty text.  ``tokenizer_file``
    must be readable on every executor.
    """
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def compute(column: pa.Array) -> list:
        coder = _coder(tokenizer_file)
        counts, id_sums, text_sums, ids, decoded = [], [], [], [], []
        for some_ids, tokens, count in chain.from_iterable(map(coder.code, text_groups(column))):
            counts.append(count)
            id_sums.append(digest(some_ids))
            text_sums.append(digest(tokens))
            if texts:
                ids.append(np.fromstring(some_ids, np.int32, sep=" "))
                decoded.append(tokens)
        return [counts, id_sums, text_sums, *([ids, decoded] if texts else [])]

    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return text_results(docs, compute, schema + ", ids array<int>, decoded string" * texts)
