"""License scan by diagonal voting.

Every pair of neighbouring words is looked up among the word pairs of the license
templates.  A match at word ``i`` of a text and word ``j`` of a template votes for the
diagonal ``i - j``: a verbatim copy puts all its votes on one diagonal, and an inserted
or lost word moves the rest to the next.  Neighbouring diagonals are merged.  A span that
enough of the template's pairs have voted for is then verified: the pairs must stand close
together and in the template's order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteorank.llm.steps import text_results
from meteorank.llm.words import LETTERS, grams, text_words

#: Short phrases, which must stand word for word, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache",
           "cc by": "cc-by", "mit license": "mit"}
#: Openings of standard notices, which may differ in some words.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this "
    "software and associated documentation files to deal in the software without "
    "restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are "
    "permitted provided that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms "
    "of the gnu general public license as published by the free software foundation": "gpl",
    "you may not use this file except in compliance with the license you may obtain a copy "
    "of the license at": "apache",
}
#: Share of a notice's word pairs that must be found, on diagonals at most so far apart.
NOTICE_SHARE = 0.7
SLACK = 3


def _pairs(texts: list[str]) -> list[list[int]]:
    out = []
    for _, _, words in text_words(pa.array(texts, pa.string()), LETTERS):
        out += [grams(words.hashes[a:b], 2).view(np.int64).tolist()
                for a, b in zip(words.first, words.first[1:])]
    return out


def _pairs_in_order(votes: str, pairs: str) -> Column:
    """How many of a template's pairs ``votes`` (position, back: the template's position
    below zero) hold in the template's order.

    The state has, for each position of the template, the longest row that ends there or
    before.
    """
    def extend(best: Column, vote: Column) -> Column:
        at = -vote["back"]
        longer = F.coalesce(F.get(best, at - 1), F.lit(0)) + 1
        return F.transform(best, lambda old, place: F.when(
            place >= at, F.greatest(old, longer)).otherwise(old))

    return F.aggregate(F.sort_array(votes), F.array_repeat(F.lit(0), F.col(pairs)), extend,
                       lambda best: F.element_at(best, -1))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, the phrases' places and labels, all labels,
    and the best share of a template that was found.

    Phrases have two words or more.  Null and empty texts have no words and no labels.
    Repeated rows, also with equal or null ids, are scanned one by one; other columns are
    ignored.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    templates = [*phrases.items(), *notices.items()]
    rows = [(number, label, number < len(phrases), at, len(pairs), pair)
            for number, ((_, label), pairs) in enumerate(
                zip(templates, _pairs([text for text, _ in templates])))
            for at, pair in enumerate(pairs)]
    #: One row without a pair meets one marker of every document, so all stay in the result.
    lookup = spark.createDataFrame(
        [*rows, (-1, None, False, 0, 1, 0)],
        "template int, label string, exact boolean, at int, pairs int, pair bigint")

    def cut(texts: pa.Array) -> list:
        counts, found = [], []
        for _, _, words in text_words(texts, LETTERS):
            counts += words.counts.tolist()
            pairs = grams(words.hashes, 2).view(np.int64)
            found += [np.append(pairs[a:max(a, b - 1)], 0) for a, b in zip(words.first, words.first[1:])]
        return [counts, found]

    placed = docs.select(F.monotonically_increasing_id().alias("place"), "doc_id", "text")
    pairs = text_results(placed, cut, "n_words bigint, pairs array<bigint>").select(
        "row.place", "row.doc_id", "n_words", F.posexplode("pairs").alias("position", "pair"))
    document = ["place", "doc_id", "n_words"]
    #: The templates are a parameter of a few hundred pairs, whatever the documents hold.
    votes = pairs.join(F.broadcast(lookup), "pair").withColumn(
        "diagonal", F.col("position") - F.col("at"))

    ordered = Window.partitionBy("place", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(ordered)
    votes = votes.withColumn("new", F.when(
        apart <= F.when(F.col("exact"), 0).otherwise(SLACK), 0).otherwise(1))
    votes = votes.withColumn("span", F.sum("new").over(ordered))
    #: A template's pairs are few, so the set of those that voted for a span is small.
    span = Window.partitionBy("place", "template", "span")
    votes = votes.withColumn("share", F.size(F.collect_set("at").over(span)) / F.col("pairs"))
    doubtful = (F.col("template") >= len(phrases)) & (F.col("share") >= NOTICE_SHARE)
    longest = max((row[4] for row in rows), default=0)
    following = span.orderBy("position").rangeBetween(0, int(longest / NOTICE_SHARE))
    votes = votes.withColumn("following", F.collect_list(F.when(doubtful, F.struct(
        "position", (-F.col("at")).alias("back")))).over(following))
    spans = votes.groupBy(*document, "template", "label", "exact", "span").agg(
        F.max(F.when(doubtful, _pairs_in_order("following", "pairs") / F.col("pairs"))
              .otherwise(F.col("share"))).alias("share"),
        F.min("diagonal").alias("word"))
    license_text = F.col("template") >= 0
    phrase = F.col("exact") & (F.col("share") == 1)
    accepted = phrase | (license_text & ~F.col("exact") & (F.col("share") >= NOTICE_SHARE))

    def labels(which):
        return F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")

    return spans.groupBy(*document).agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("word"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("word"))).cast("long").alias("last_word"),
        labels(phrase).alias("base_labels"), labels(accepted).alias("labels"),
        F.coalesce(F.max(F.when(license_text, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("place")
