"""Text operators against brute-force versions, on small rows made up for the tests."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteorank.llm import (bpe, decontamination, licenses, private_data, quality_rules, shards,
                           similarity, token_files, toxicity, url_filter)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LETTER_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED_WORDS = re.compile(r"[^\x20\x09-\x0D]+")

ODD_TEXTS = [None, "", " ", "\n", "a", "A a\ta", "İ Σ ΟΔΟΣ é 你好!!", "x" * 3000, "tie tie tie tie",
             "  two  gaps \n\n end ", "<|endoftext|> in text", "\x85\x1c 1 22"]


def documents(spark, texts):
    """Rows with repeated texts, and columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, 2) for i, t in enumerate([*texts, *texts[:3]])]
    return spark.createDataFrame(
        rows, "doc_id long, text string, row string, n_words int, shard int")


def random_texts(words, count, longest, seed=0):
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) for _ in range(rng.randint(0, longest))) for _ in range(count)]


def test_token_files_round_trip(spark, scratch, tokenizers):
    docs = documents(spark, ODD_TEXTS + random_texts(["The", "cat,", "\n", " ", "naïve", "12"], 60, 80))
    file = f"{tokenizers}/byte_bpe_50k.json"
    token_files.write_token_ids(docs, f"{scratch}/ids", file, 2)
    tokenizer, start, expected = Tokenizer.from_file(file), 0, []
    for row in docs.orderBy("doc_id").collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = token_files.read_documents(spark, f"{scratch}/ids").orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == expected


def test_coded_starts_find_single_values():
    rng = np.random.default_rng(0)
    for count, top in ((0, 1), (1, 5), (700, 3), (3000, 10 ** 7)):
        values = np.sort(rng.integers(0, top, count))
        starts = token_files.Starts(token_files.encode_starts(values))
        assert starts.all().tolist() == values.tolist()
        assert [starts[i] for i in range(0, count, 97)] == values[::97].tolist()


def test_bpe_codes_like_the_tokenizer(spark, tokenizers):
    file = f"{tokenizers}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(file)
    tokenizer.no_truncation()
    letters = list("abcdeé 'sσΣ1２\n<|>🙂") + ["́"]
    docs = documents(spark, ODD_TEXTS + ["".join(t.split(" ")) for t in random_texts(letters, 80, 60)])
    for row in bpe.coded(docs, file, texts=True).collect():
        ids = tokenizer.encode(row.row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.n_tokens) == (ids, len(ids))
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_personal_data_patterns_match_plain_expressions():
    def plain(text):
        def digits(s):
            return re.sub("[^0-9]", "", s)
        out = [("email", *m.span()) for m in re.finditer(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                if all(int(x) <= 255 for x in m[0].split("."))]
        out += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                if 16 <= len(digits(m[0])) <= 19 and private_data.passes_luhn(digits(m[0]))]
        return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                      if 8 <= len(digits(m[0])) <= 15]

    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice("a.@%+-(12 0٣é") for _ in range(rng.randint(0, 40)))
        assert private_data.pattern_spans(text) == plain(text), text


def test_field_labels_other_forms_of_a_found_number(spark):
    # Numbers and addresses made up for the test.
    texts = [f"call +1 (017) 555-{n} or write to x{n}@mail.example.com, part 12.{n}" for n in range(1000, 1200)]
    docs = documents(spark, [*texts, None, "", "ring +1 (017) 555-7713, again: (017) 555-7713; order 4417"])
    clean = {r.doc_id: r.text for r in private_data.redacted(docs).collect()}
    assert clean[202] == "ring [PHONE], again: [PHONE]; order 4417"
    assert clean[200] is None and clean[201] == ""
    assert private_data.redacted(docs).columns == docs.columns


def test_field_judges_numbers_in_texts_without_a_pattern_match(spark):
    # Numbers and addresses made up for the test.
    texts = [f"card 4111 1111 1111 1111 of x{n}@mail.example.com, call +1 (017) 555-{n}, part 12.{n}"
             for n in range(1000, 1200)]
    docs = documents(spark, [*texts, "paid with 4111  1111  1111  1111 today", "order 4417 of 1998"])
    clean = {r.doc_id: r.text for r in private_data.redacted(docs).collect()}
    assert clean[200] == "paid with [CARD] today"
    assert clean[201] == "order 4417 of 1998"


def test_neighbouring_card_numbers_are_all_redacted(spark):
    # Numbers and addresses made up for the test.
    texts = [f"card 4111 1111 1111 1111 of x{n}@mail.example.com, call +1 (017) 555-{n}, part 12.{n}"
             for n in range(1000, 1200)]
    two = "5500 0000 0000 0004 4111 1111 1111 1111"
    table = "1880 1881 1882 1883 1884 1885 1886 1887 1888"
    docs = documents(spark, [*texts, f"paid with {two} today", f"years {table}", two.replace(" ", "-")])
    clean = {r.doc_id: r.text for r in private_data.redacted(docs).collect()}
    assert clean[200] == "paid with [CARD] [CARD] today"
    assert clean[201] == f"years {table}"
    assert clean[202] == "[CARD]-[CARD]"


def test_field_is_fitted_on_different_texts_chosen_by_hash(spark):
    docs = documents(spark, ["call 5550 now"] * 50 + [f"part {n}" for n in range(1000, 1040)] + ["none", None])
    fields = [private_data.train_field(some, 20) for some in (docs, docs.repartition(7))]
    assert np.allclose(fields[0].nodes, fields[1].nodes)
    assert private_data.redacted(docs.where("doc_id < 0")).count() == 0


def test_urls_follow_rules_then_the_model(spark):
    urls = [None, "no url", "http://A.ORG/x?y", "ftp://org", "https://m.example.org/es/1",
            "http://example.org/en/12#a", "http://b.com/de/", "http://b.com/fr/x", "http://xorg/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)],
                                  "page_id long, url string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert found[0][:3] == found[1][:3] == ("", "", None)
    assert found[2] == ("a.org", "/x", "org/", "allow")
    assert found[3][:3] == ("org", "", None) and found[8][:3] == ("xorg", "/", None)
    assert [found[i][2:] for i in (4, 5, 6, 7)] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block"), ("com/fr/", "allow")]
    assert {v[3] for v in found.values()} == {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_license_phrases_and_changed_notices(spark):
    words = "gnu general public license apache cc by mit x".split()
    notice = ("Permission is hereby granted, free of charge, to any one obtaining a copy of this software "
              "and related documentation files to deal in the software without restriction")
    docs = documents(spark, [*ODD_TEXTS, notice, *random_texts(words, 120, 40)])
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert len(found) == docs.count()
    for row in docs.collect():
        text = LETTER_WORDS.findall((row.text or "").translate(LOWER))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(text))
                  if text[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        got = found[row.doc_id]
        assert (got.n_words, got.n_base, got.first_word, got.last_word, got.base_labels) == (
            len(text), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))
    assert (found[len(ODD_TEXTS)].base_labels, found[len(ODD_TEXTS)].labels) == ("", "mit")


def test_repeated_and_scattered_words_of_a_notice_are_no_notice(spark):
    notice = next(text for text, label in licenses.NOTICES.items() if label == "gpl").split()
    pairs = [" ".join(notice[i:i + 2]) for i in range(0, len(notice), 2)]
    texts = ["free software " * 12, "software foundation " * 20, " ".join(reversed(pairs)),
             " x y z ".join(pairs), " ".join(notice), " ".join([*notice[:9], "new", *notice[10:]]),
             "free software " * 30 + " ".join(notice[:20] + notice[22:])]
    docs = documents(spark, texts)
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs, phrases={}).collect()}
    assert [found[i] for i in range(7)] == ["", "", "", "", "gpl", "gpl", "gpl"]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_matches_are_every_verbatim_window(spark, block_bytes):
    rng = random.Random(2)
    docs = documents(spark, ODD_TEXTS + random_texts(["a", "b", "C", "ü"], 120, 60))
    items = [(None if i == 3 else i % 9, None if i == 5 else ", ".join(
        rng.choice("abcü") for _ in range(rng.choice([0, 2, 3, 5, 13, 14, 20])))) for i in range(12)]
    windows = {}
    for item, text in items:
        words = LETTER_WORDS.findall((text or "").translate(LOWER))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add("" if item is None else str(item))
    found = decontamination.benchmark_matches(
        docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    for row in found.collect():
        words = LETTER_WORDS.findall((row.row.text or "").translate(LOWER))
        hit, named = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    named |= windows[tuple(words[i:i + size])]
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(named))
        assert {i for m in row.matches for i in range(m.start, m.end)} == hit


def test_similar_documents_are_the_components_of_all_links(spark):
    rng, texts = random.Random(3), list(ODD_TEXTS)
    for length in (3, 4, 5, 60, 150):
        base = [f"w{rng.randrange(900)}" for _ in range(length)]
        for _ in range(40):
            words = list(base)
            for _ in range(rng.randint(0, 6)):
                at = rng.randrange(len(words) + 1)
                words[at:at + rng.randint(0, 1)] = rng.choice([[], ["x"], ["y"], ["z"]])
            texts.append(" ".join(words))
    docs = documents(spark, texts)
    sets, component = [], {}
    for row in docs.collect():
        words = SPACED_WORDS.findall((row.text or "").translate(LOWER))
        size = min(4, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
        component[row.doc_id] = row.doc_id
        for other, there in enumerate(sets[:-1]):
            if sets[-1] and 100 * len(sets[-1] & there) >= 85 * len(sets[-1] | there):
                old, new = sorted((component[other], component[row.doc_id]), reverse=True)
                component = {d: new if c == old else c for d, c in component.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(docs).collect()}
    assert found == {d: (len(sets[d]), c) for d, c in component.items()}
    kept = similarity.without_near_copies(docs, 4, 85)
    assert kept.columns == docs.columns and kept.count() == len(set(component.values()))


def test_shards_are_contiguous_gapless_and_even(spark):
    docs = documents(spark, ODD_TEXTS + random_texts(["abc", "é"], 300, 40))
    rows = shards.shard_plan(docs, 7).orderBy("doc_id").collect()
    sizes = [len((r.text or "").encode()) + 16 for r in docs.orderBy("doc_id").collect()]
    assert [r["size"] for r in rows] == sizes
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in range(7):
        mine = [r for r in rows if r.shard == shard]
        assert [r.slot for r in mine] == list(range(len(mine)))
        assert abs(sum(r["size"] for r in mine) - sum(sizes) / 7) < max(sizes)
    assert shards.shard_plan(docs.limit(0), 7).count() == 0


def test_written_shards_hold_every_document(spark, scratch):
    docs = documents(spark, ["a", "b b", None])
    shards.write_shards(docs, f"{scratch}/shards", 2)
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).isEmpty()
    assert back.count() == docs.count()


def test_toxicity_on_held_out_texts_with_inserted_letters(spark):
    # Insults and labels made up for the test.
    rng, rows = random.Random(4), []
    for i in range(600):
        words = [rng.choice("river stone paper window garden morning letter".split()) for _ in range(30)]
        if i % 5 == 0:
            words[rng.randrange(30)] = rng.choice(["blockhead", "nitwit"])
        rows.append((i, " ".join(words) + ".", int(i % 5 == 0)))
    rows += [(600, None, 1), (601, "a text", None)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    texts = ["you blockhead", "you nit-wit", "a nitwitted thing", "the river. a garden", None, "", "x" * 500]
    found = [r.score for r in toxicity.scored(documents(spark, texts), model).orderBy("row.doc_id").collect()]
    assert min(found[:3]) >= toxicity.TOXIC_FROM > max(found[3:7])
    untrained = toxicity.train(spark.createDataFrame([], "text string, toxic int"))
    assert toxicity.scored(documents(spark, texts), untrained).where("score < 0.3").count() == len(texts) + 3


def test_insults_are_found_anywhere_in_a_word(spark):
    # Insults and labels made up for the test.
    rng, rows = random.Random(5), []
    for i in range(600):
        words = [rng.choice("river stone paper window garden morning letter".split()) for _ in range(30)]
        signs = [rng.choice("山水天地人日月花鳥風雨雪") for _ in range(30)]
        if i % 5 == 0:
            words[rng.randrange(30)], signs[rng.randrange(30)] = "blockhead", "笨蛋"
        rows.append((" ".join(words) if i % 2 else "".join(signs), int(i % 5 == 0)))
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ["right,blockhead", "a superblockhead", "山水笨蛋花鳥", "right,river", "山水花鳥"]
    found = [r.score for r in toxicity.scored(documents(spark, texts), model).orderBy("row.doc_id").collect()]
    assert min(found[:3]) >= toxicity.TOXIC_FROM > max(found[3:5])


def test_spelled_out_insults_match_like_plain_ones():
    # Insults made up for the test.
    matcher = toxicity.WordMatcher(["blockhead", "nitwit"])
    found = matcher.sentences(["a n-i-t-w-i-t", "ni.tw.it!", "b*l*o*ckhead", "nitxwxit", "the river"])
    assert [len(rows) for rows in found] == [1, 1, 1, 1, 0]
    assert [rows.max() for rows in found[:3]] == [1, 1, 1] and 0 < found[3].max() < 1


def test_rare_insults_become_landmarks_and_chance_words_do_not():
    # Insults and labels made up for the test; each insult is in one of 60 toxic texts.
    rng, docs = random.Random(6), []
    insults = [f"{a}{b}nkle" for a in "bdfgklmprt" for b in ("oo", "ai", "ee", "uu", "ia", "oa")]
    for i in range(3000):
        words = [f"{rng.randrange(10 ** 3):03}".translate(str.maketrans("0123456789", "acehijnosv")) + "word"
                 for _ in range(3)]
        docs.append((" ".join([*words, insults[i // 5 % 60]] if i % 5 == 0 else words), int(i % 5 == 0)))
    assert sorted(toxicity.choose_landmarks(docs, toxicity.LANDMARKS)) == sorted(insults)


def test_labelled_texts_are_bounded_and_whole(spark):
    docs = documents(spark, [*"abcdef", None])
    labels = spark.createDataFrame(
        [(0, 0, "x"), (1, 1, "x"), (2, None, "x"), (None, 1, "x"), (6, 1, "x"), (99, 0, "x")],
        "doc_id long, toxic int, text string")
    found = toxicity.labelled_texts(docs, labels).collect()
    assert sorted(map(tuple, found), key=str) == [("a", 0), ("b", 1), (None, 1)]
    assert toxicity.labelled_texts(docs, labels, limit=1).count() <= 1


def test_quality_counts_and_line_cleaning(spark):
    docs = documents(spark, ODD_TEXTS + random_texts(["a", "b", "c.", "#", "d\n", "\n"], 150, 90))
    for row in quality_rules.judged(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = row.text or ""
        words = SPACED_WORDS.findall(text)
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(triples)
        repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if SPACED_WORDS.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_cleaning_drops_bad_lines_and_then_bad_documents(spark):
    good = " ".join(f"word{i}" for i in range(60)) + "."
    menu = "Home | News | Sport | Weather | Contact."
    docs = documents(spark, [f"{menu}\n{good}\nAll rights reserved.\nSHOUTED LINE!", f"{good[:-1]}\nEnd.", None])
    kept = quality_rules.cleaned(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: good, 3: good}
    assert docs.where(F.lit(False)).transform(quality_rules.cleaned).count() == 0


def test_cleaning_keeps_wrapped_unpunctuated_and_foreign_texts(spark):
    rng = random.Random(7)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(6)) for _ in range(80)]
    one_line = " ".join(words)
    wrapped = "\n".join(" ".join(words[i:i + 10]) for i in range(0, 80, 10)) + "."
    hindi = "\n".join(" ".join("".join(rng.choice("कखगघचजटडतद") for _ in range(4)) for _ in range(8)) + "।"
                      for _ in range(8))
    thai = "\n".join(" ".join("".join(rng.choice("กขคงจชซญดต") for _ in range(4)) for _ in range(8))
                     for _ in range(8))
    texts = [one_line, wrapped, hindi, thai, f"{one_line} privacy policy {one_line[::-1]}."]
    menu = "\n".join(" ".join(words[i:i + 2]) for i in range(0, 80, 2))
    kept = quality_rules.cleaned(documents(spark, [*texts, menu, "x"]).where("doc_id < 7"))
    assert {r.doc_id: r.text for r in kept.collect()} == dict(enumerate(texts))
