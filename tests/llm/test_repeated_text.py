"""Removing repeated passages against comparing every window of every document."""

import random

import pytest

from meteorank.llm import repeated_text


def plain_removal(docs, words):
    first = {}
    split = {doc_id: (text or "").encode().split() for doc_id, text in docs}
    for doc_id, found in split.items():
        for i in range(len(found) - words + 1):
            window = tuple(found[i:i + words])
            first[window] = min(doc_id, first.get(window, doc_id))
    rows = []
    for doc_id, found in split.items():
        gone = set()
        for i in range(len(found) - words + 1):
            if first[tuple(found[i:i + words])] < doc_id:
                gone.update(range(i, i + words))
        kept = b" ".join(w for i, w in enumerate(found) if i not in gone).decode()
        rows.append((doc_id, kept, len(found), len(gone)))
    return sorted(rows)


def made_up_documents(seed):
    """Passages from a small stock put together with changes, so that paths branch, join,
    end with texts and repeat within one document."""
    rng = random.Random(seed)
    stock = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(2, 60))]
             for _ in range(12)]
    docs = [(5, None), (6, ""), (7, " "), (8, "x"), (9, "A a  é\t" * 20), (4, "A a é " * 30),
            (1, "tie " * 40), (2, "tie " * 41), (3, "one two " * 20)]
    for i in range(60):
        text = [w for part in rng.choices(stock, k=rng.randint(1, 5)) for w in part]
        for _ in range(rng.choice([0, 0, 1, 3])):
            text[rng.randrange(len(text))] = rng.choice(["new", "A", "é"])
        docs.append((100 + i * 7 % 60, rng.choice([" ", "  ", "\n"]).join(text)))
    return docs


@pytest.mark.parametrize("words,block,bucket", [(13, 8 << 20, 4 << 20), (4, 900, 60), (2, 900, 60)])
def test_removed_words_are_those_of_repeated_windows(spark, monkeypatch, words, block, bucket):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeated_text, "BUCKET_NODES", bucket)
    docs = made_up_documents(words)
    table = spark.createDataFrame([(i, t, "b", i) for i, t in docs],
                                  "doc_id long, text string, block string, n_words long")
    found = repeated_text.without_repeats(table, words).collect()
    assert sorted(map(tuple, found)) == plain_removal(docs, words)


def test_empty_table_null_ids_and_very_long_words(spark):
    schema = "doc_id long, text string"
    assert repeated_text.without_repeats(spark.createDataFrame([], schema)).count() == 0
    passage = " ".join(map(str, range(20))) + " " + "w" * 1_200_000
    rows = [(None, passage), (3, f"new {passage}"), (3, passage), (4, passage + "x")]
    found = repeated_text.without_repeats(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [
        (0, 21, 0), (3, 21, 21), (3, 22, 21), (4, 21, 20)]
