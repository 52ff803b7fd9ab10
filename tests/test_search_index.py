"""The word index: pages made up for the tests, and plain counting over the stored dump."""

from __future__ import annotations

import unicodedata
import xml.etree.ElementTree as ET
from collections import Counter

from pyspark.sql import functions as F

from helpers import assert_same_rows
from meteorank.operators import search_index

DOCTYPE = '<!DOCTYPE html PUBLIC "x" "x.dtd">'


def page(body, before=""):
    return f'{DOCTYPE}<html><body>{before}<div id="bodyContent">{body}</div> outside</body></html>'


def indexed(spark, lines, path):
    search_index.write_index(spark.createDataFrame([(line,) for line in lines], "line string"), path)
    return search_index.read_index(spark, path)


def test_what_a_word_is(spark, scratch):
    lines = ["A:" + page('Lake <b>LAKE</b>s caf&#233; cafe a&nbsp;b 12x<!-- no -->3 R & B l&amp;m <i title="no"/>'),
             "A:" + page("lake"), "A:" + page("lake"), "B:" + page("it's LAKE_9 ΣΟΦΟΣ", "<div>before</div>"),
             "Talk~A:" + page("lake"), "C:" + page("lake<br>"), "D:" + page(" "), "E:<html>none</html>", "none", ":x"]
    found = indexed(spark, lines, f"{scratch}/index")
    words = {("lake", "A"): 3, ("lake", "B"): 1} | {(w, "A"): 1 for w in (
        "s", "café", "cafe", "a", "b", "12x", "3", "r", "l", "m")} | {
        (w, "B"): 1 for w in ("it", "s", "9", "σοφος")}
    words["b", "A"] = 2
    pages = Counter(word for word, _ in words)
    assert_same_rows(found.collect(), [(w, p, n, pages[w]) for (w, p), n in words.items()])
    assert_same_rows(search_index.pages_with(spark, f"{scratch}/index", "LaKe").collect(),
                     [("lake", "A", 3, 2), ("lake", "B", 1, 2)])
    assert search_index.pages_with(spark, f"{scratch}/index", "outside").count() == 0


def test_a_look_up_reads_one_folder(spark, scratch):
    indexed(spark, [f"P{i}:" + page(f"word{i} all") for i in range(100)], f"{scratch}/index")
    rows = search_index.pages_with(spark, f"{scratch}/index", "word7")
    assert [tuple(r) for r in rows.collect()] == [("word7", "P7", 1, 1)]
    folders = {f.split("folder=")[1].split("/")[0] for f in
               (r[0] for r in rows.selectExpr("input_file_name()").collect())}
    assert len(folders) == 1
    plan = spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(folder" in plan and "EqualTo(word,word7)" in plan


def test_words_are_counted_where_their_rows_are_stored(spark, scratch):
    pages = {"all": range(40), "some": range(0, 40, 3), "one": [7]}
    rows = [(word, f"P{i:02}", i + 1) for word, has in pages.items() for i in has]
    path = f"{scratch}/found"
    spark.createDataFrame(rows, "word string, page string, n_occurrences bigint").write.parquet(path)
    found = spark.read.parquet(path)
    expected = [(*row, len(pages[row[0]])) for row in rows]
    for common_pages in (0, 20, 100):
        stored = search_index.index_rows(found, common_pages).withColumn("part", F.spark_partition_id())
        # Small parts would be put together.
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            got = stored.collect()
        finally:
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        assert_same_rows([r[:4] for r in got], expected)
        in_order = [(r.part, r.folder, r.word, r.page) for r in got]
        assert in_order == sorted(in_order)
        # Only a word on many pages lies in several parts.
        assert (len({r.part for r in got if r.word == "all"}) > 1) == (common_pages < 40)
    plan = spark._jvm.PythonSQLUtils.explainString(search_index.index_rows(found)._jdf.queryExecution(), "simple")
    # Only the counts of words are shuffled besides the rows, which are shuffled and sorted once.
    assert plan.count("Exchange rangepartitioning") == plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1 and "SortMergeJoin" not in plan


def test_an_index_of_no_pages(spark, scratch):
    assert indexed(spark, [None, "", "none", "A:" + page("")], f"{scratch}/index").collect() == []


def plain_words(element):
    """Words of an element's own text, of its children, and of the text between them."""
    texts = [element.text, *(c.tail for c in element)]
    for text in texts:
        word = ""
        for char in (text or "") + " ":
            if unicodedata.category(char)[0] in "LM" or unicodedata.category(char) == "Nd":
                word += char
            elif word:
                yield word.lower()
                word = ""
    for child in element:
        yield from plain_words(child)


def containers(element):
    if element.tag.lower() == "div" and element.get("id", "").lower() == "bodycontent":
        yield element
    else:
        for child in element:
            yield from containers(child)


def test_index_of_the_stored_dump(spark, tiny, scratch):
    lines = [r.line for r in spark.read.parquet(f"{tiny}/page_dump.parquet").select("line").collect()]
    counts = Counter()
    for line in set(lines):
        name, colon, html = line.partition(":")
        if not colon or not name or "~" in name:
            continue
        try:
            root = ET.fromstring(html.replace(" & ", " &amp; "))
        except ET.ParseError:
            continue
        counts.update((word, name) for found in containers(root) for word in plain_words(found))
    pages = Counter(word for word, _ in counts)
    assert counts
    assert_same_rows(indexed(spark, lines, f"{scratch}/index").collect(),
                     [(w, p, n, pages[w]) for (w, p), n in counts.items()])
