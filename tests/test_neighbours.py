"""Paths, groups, triangles and related pages against plain Python, on graphs made up for the tests."""

from __future__ import annotations

import random
import re
from collections import deque

import pytest

from helpers import assert_same_rows
from meteorank.operators import hubs

SCHEMA = "page string, links array<string>"


def random_graph(seed, n=40, popular=True):
    """Rows with repeats, null lists and targets, self-links and targets without a row, and
    one page that links to everything."""
    rng = random.Random(seed)
    names = [f"p{i}é" if i % 5 == 0 else f"P{i}" for i in range(n)]
    rows = [(rng.choice(names), [rng.choice(names[:8] if rng.random() < 0.3 else names + ["gone", None])
                                 for _ in range(rng.randint(0, 4))]) for _ in range(n)]
    rows += rows[:3] + [("alone", None), ("selfish", ["selfish"])]
    if popular:
        rows.append(("everything", names + ["everything"]))
    return rows


def links_of(rows):
    links = {}
    for page, targets in rows:
        links.setdefault(page, set()).update(t for t in targets or () if t is not None)
    for target in set().union(*links.values()):
        links.setdefault(target, set())
    return links


def reachable(links, start):
    steps, queue = {start: 0}, deque([start])
    while queue:
        page = queue.popleft()
        for target in links[page] - steps.keys():
            steps[target] = steps[page] + 1
            queue.append(target)
    return steps


@pytest.mark.parametrize("chunk", [100_000, 5])
def test_hubs_and_authorities(spark, chunk):
    rows = random_graph(7)
    links = links_of(rows)
    hub = dict.fromkeys(links, 1.0)
    for _ in range(10):
        authority = dict.fromkeys(links, 0.0)
        for page, targets in links.items():
            for target in targets:
                authority[target] += hub[page]
        authority = {p: a / sum(authority.values()) for p, a in authority.items()}
        hub = {p: sum(authority[t] for t in targets) for p, targets in links.items()}
        hub = {p: h / sum(hub.values()) for p, h in hub.items()}
    table = spark.createDataFrame(rows, SCHEMA)
    assert_same_rows(hubs.hubs_and_authorities(table, chunk_size=chunk).collect(),
                     [(p, hub[p], authority[p]) for p in links])


def test_hubs_without_links(spark):
    table = spark.createDataFrame([("a", None), ("b", [])], SCHEMA)
    assert_same_rows(hubs.hubs_and_authorities(table).collect(), [("a", 0.0, 0.0), ("b", 0.0, 0.0)])
    assert hubs.hubs_and_authorities(table.limit(0)).count() == 0
