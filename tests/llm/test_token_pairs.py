"""Token pairs against encoding each whole text and comparing every pair of tokens."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meteorank.llm import token_pairs


def ends(parts):
    total, found = 0, []
    for part in parts:
        total += len(part)
        found.append(total)
    return found


def plain_alignment(texts, byte_file, piece_file):
    first, second = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    first.encode_special_tokens = True
    bytes_a, bytes_b = token_pairs.byte_level_tokens(byte_file), token_pairs.piece_tokens(second)
    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts = [bytes_a[i] for i in a], [bytes_b[i] for i in b]
        if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
            rows.append(([], [], [], ""))
            continue
        end_a, end_b = map(ends, parts)
        links = [(x, y) for x, p in zip(a, end_a) for y, q in zip(b, end_b) if p == q]
        groups, low = [], 0
        for cut in sorted(set(end_a) & set(end_b)):
            groups.append("|".join(",".join(str(i) for i, end in zip(ids, at) if low < end <= cut)
                                   for ids, at in ((a, end_a), (b, end_b))))
            low = cut
        rows.append((a, b, links, sha256(";".join(groups).encode()).hexdigest()))
        counts.update(links)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(len(a), len(b), len(links), len(links), sum(counts[x, y] == most[y] for x, y in links),
             sum(counts[link] for link in links), digest) for a, b, links, digest in rows], counts


@pytest.mark.parametrize("block", [1, 300, 1 << 23])
def test_alignment_matches_whole_texts(spark, tokenizers, monkeypatch, block):
    monkeypatch.setattr(token_pairs, "BLOCK_CHARS", block)
    rng = random.Random(block)
    words = ["The", "cat,", "\n", "", " ", "naïve", "12", "don't", "\t", "ﬁ", "Ａ1", "你好", "é",
             "<s>", "<|endoftext|>", "antidisestablishment", "\x85", "　", "\x1c", "'s", "  "]
    texts = [None, "", " ", "  ", "a", "a ", " a  b ", "▁ seen as a space", "x" * 3000, "\x00",
             *[" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(90)]]
    texts += texts[:20]
    files = f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, pair long").repartition(3)
    index = token_pairs.index_pairs(docs, *files)
    table = token_pairs.pair_table(index)
    rows, counts = plain_alignment(texts, *files)
    found = token_pairs.document_scores(index, table).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(i, *row) for i, row in enumerate(rows)]
    assert {(r.a, r.b): r.n_links for r in table.collect()} == dict(counts)


def test_pair_documents_and_empty_tables(spark, tokenizers):
    files = f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"
    docs = spark.createDataFrame([(1, "the the the"), (2, "the"), (3, None)], "doc_id long, text string")
    [row] = token_pairs.pair_table(token_pairs.index_pairs(docs, *files)).collect()
    assert (row.n_docs, row.n_links, row.is_best) == (2, 4, True)
    index = token_pairs.index_pairs(docs.limit(0), *files)
    assert token_pairs.document_scores(index, token_pairs.pair_table(index)).count() == 0
