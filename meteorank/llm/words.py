"""Words and word shingles of whole Arrow text columns as 64-bit hashes.

Texts stay in Arrow's buffers; no Python string is made for a word.  A word's hash is a
polynomial over its bytes, so all words of a slice come from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Sums over a slice take some sixty times its bytes, in every Python worker.
SLICE_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int) -> np.ndarray:
    factors = np.full(SLICE_BYTES + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS, _INVERSES = _powers(_BASE), _powers(_INVERSE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def alphabet(separators: bytes, fold_case: bool) -> np.ndarray:
    """A weight for each byte; separators weigh nothing.  Case folding covers A-Z only."""
    weights = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if fold_case:
        weights[ord("A"):ord("Z") + 1] = weights[ord("a"):ord("z") + 1]
    weights[list(separators)] = 0
    return weights


#: Words split at white space, and lower-cased words of letters and digits (every
#: non-ASCII character counts as a letter).
SPACED = alphabet(b"\t\n\x0b\x0c\r ", fold_case=True)
LETTERS = alphabet(bytes(c for c in range(128) if not chr(c).isalnum()), fold_case=True)


@dataclass(frozen=True)
class Words:
    """Word hashes of consecutive texts; text ``i`` has those from first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def _word_sums(data: np.ndarray, text_starts: np.ndarray, weights: np.ndarray):
    """Each word's sum over its bytes, where it starts and where it ends."""
    code = weights[data]
    inside = code != 0
    joined = inside[1:] & inside[:-1]
    inner = text_starts[(text_starts > 0) & (text_starts < len(data))]
    joined[inner - 1] = False
    starts = inside.copy()
    starts[1:] &= ~joined
    ends = inside.copy()
    ends[:-1] &= ~joined
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(code * _POWERS[:len(data)], out=sums[1:])
    return (sums[ends] - sums[starts]) * _INVERSES[starts], starts, ends


def _long_text_hashes(data: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Word hashes of one text of any length; a word cut by a slice's end is joined again."""
    found, open_length = [np.zeros(0, np.uint64)], 0
    for low in range(0, len(data), SLICE_BYTES):
        part = data[low:low + SLICE_BYTES]
        sums, starts, ends = _word_sums(part, np.zeros(1, np.int64), weights)
        if open_length and len(sums) and starts[0] == 0:
            found[-1][-1:] += sums[:1] * np.uint64(pow(_BASE, open_length, 1 << 64))
            sums, starts[0] = sums[1:], -open_length
        open_length = int(ends[-1] - starts[-1]) if len(ends) and ends[-1] == len(part) else 0
        if len(sums):
            found.append(sums)
    return mix(np.concatenate(found))


def text_words(texts: pa.Array, weights: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """(from row, to row, words) for slices of about ``SLICE_BYTES``, or one longer text.

    A null text has no words.
    """
    column = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, buffer = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        part = data[offsets[row]:offsets[to]]
        if len(part) > SLICE_BYTES:
            hashes = _long_text_hashes(part, weights)
            first = np.array([0, len(hashes)])
        elif len(part):
            text_starts = offsets[row:to] - offsets[row]
            sums, starts, _ = _word_sums(part, text_starts, weights)
            hashes = mix(sums)
            first = np.append(np.searchsorted(starts, text_starts), len(hashes))
        else:
            hashes, first = np.zeros(0, np.uint64), np.zeros(to - row + 1, np.int64)
        yield row, to, Words(hashes, first)
        row = to


def grams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` consecutive words from each position that has as many."""
    count = max(0, len(hashes) - length + 1)
    out = np.full(count, length, np.uint64)
    for i in range(length):
        out = mix(out * np.uint64(_BASE) + hashes[i:i + count])
    return out


def shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles; a shorter text is one shingle, an empty one none."""
    full = grams(words.hashes, length)
    for low, high in zip(words.first[:-1], words.first[1:]):
        if high - low >= length:
            yield np.unique(full[low:high - length + 1])
        else:
            yield grams(words.hashes[low:high], high - low) if high > low else full[:0]
