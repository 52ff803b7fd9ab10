"""The audit of filter orders against applying every order one document at a time."""

import re
from itertools import permutations

import pytest

from meteorank.llm import filter_audit

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_signals(text):
    words = WORDS.findall(text)
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text),
            len(re.findall(r"[#$%&*|]", text)))


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_signals_of_odd_texts(monkeypatch, piece):
    monkeypatch.setattr(filter_audit, "PIECE_BYTES", piece)
    for text in ["", " ", "a", " a", "a ", "A a\tA a\x0bé", "你好 $ 你好|\n\nX#", "\x85 \x1c x\r\ny",
                 "😀 😀 Ä", "x" * 50 + " " + "x" * 49]:
        assert filter_audit.text_signals(text.encode()) == plain_signals(text), text


def plain_audit(docs, labels):
    """Apply the filters one after another, in every order."""
    texts = {}
    for doc_id, text, _ in docs:
        texts[text or ""] = min(doc_id, texts.get(text or "", doc_id))
    failed = {}
    for doc_id, text, _ in docs:
        words, distinct, capitals, chars, symbols = plain_signals(text or "")
        failed[doc_id] = {name for name, fails in {
            "A": words < 200, "B": 100 * distinct < 50 * words, "C": 100 * capitals > 2 * chars,
            "D": symbols > 0, "E": doc_id > texts[text or ""]}.items() if fails}
    rows, removed_by = {}, {}
    for part in {source or "" for _, _, source in docs}:
        for order in permutations("ABCDE"):
            left = [i for i, _, source in docs if (source or "") == part]
            everyone = list(left)
            for step, name in enumerate(order, 1):
                removed = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                gone = set(everyone) - set(left) - set(removed)
                key = part, name
                removed_by[key] = removed_by.get(key, 0) + len(removed)
                rows[part, "".join(order), step] = (
                    len(left), len(removed), sum(name in failed[i] for i in gone),
                    sum(failed[i] == {name} for i in everyone),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in removed))
    return {(part, order, step): (*row, removed_by[part, order[step - 1]])
            for (part, order, step), row in rows.items()}


def test_every_order_matches_filtering_step_by_step(spark):
    # Texts made up so that every filter fails alone and together with others.
    long = " ".join(f"word{i}" for i in range(210))
    texts = [long, long, long + " $", long.upper(), "a " * 250, "a " * 250, "A b", "", None, "#",
             long + " $", "word " * 5, long.title(), long + "x", long + "y", long]
    docs = [(i * 3, text, [None, "", "s1", "s2"][i % 4]) for i, text in enumerate(texts)]
    labels = {i * 3: (i % 2, int(i % 3 == 0)) for i in range(0, 16, 2)} | {9: (None, 1), 999: (1, 1)}
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    marks = spark.createDataFrame([(i, *pair) for i, pair in labels.items()] * 2,
                                  "doc_id long, quality int, toxic int")
    found = filter_audit.filter_interactions(table.withColumn("n_words", table.doc_id), marks)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == plain_audit(docs, labels)
    assert found.count() == 3 * 120 * 5
    assert filter_audit.filter_interactions(table.limit(0), marks).count() == 0
