"""Word hashes of texts longer than one slice."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from meteorank.llm import words
from meteorank.llm.steps import small_batches


def hashes(text, weights=words.SPACED):
    return np.concatenate([found.hashes for *_, found in words.text_words(pa.array([text]), weights)])


@pytest.mark.parametrize("gap", [0, 1, 2, 3])
def test_words_of_any_length_count_once(gap):
    long, longer = "a" * 1_500_000, "bé" * 1_250_000
    texts = ["x", "a b c", long, longer, "y" * (1 << 20), "z"]
    joined = (" " * gap) + " ".join(texts)
    whole = hashes(joined)
    assert whole.tolist() == [h for text in texts for h in hashes(text)]
    assert len(whole) == 8 and len(set(whole.tolist())) == 8


def test_slices_do_not_change_hashes(monkeypatch):
    text = "one  two threefourfive six\n seven " * 3
    plain = hashes(text)
    for size in range(1, 40):
        monkeypatch.setattr(words, "SLICE_BYTES", size)
        assert hashes(text).tolist() == plain.tolist()


def test_scan_needs_little_memory():
    texts = pa.array(["some words of a text " * 50] * 4000)
    tracemalloc.start()
    try:
        for _ in words.text_words(texts, words.SPACED):
            pass
        assert tracemalloc.get_traced_memory()[1] < 20_000_000
    finally:
        tracemalloc.stop()


def test_small_batches_hold_few_bytes_and_every_row():
    texts = ["ab", "", "é", "abcdefgh", "a", "b", "", "c"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(8)), pa.array(texts)], ["id", "text"])
    parts = [part.column(1).to_pylist() for part in small_batches(batch, 1, 4)]
    assert parts == [["ab", "", "é"], ["abcdefgh"], ["a", "b", "", "c"]]
