"""Property tests: random dirty readings against a plain-Python statement of the rules,
and results that do not depend on partitioning."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meteorank.operators import climate

INT = re.compile(r"[+-]?[0-9]+")

# Made-up readings: valid and invalid values, odd element codes and dates.
values = st.one_of(st.integers(-3000, 3000).map(str), st.sampled_from(
    ["+20", " 7", "12.5", "", "n/a", "2147483647", "2147483648", "-2147483648", "1e2",
     "NaN", "--5", "٣", None]))
rows = st.lists(st.tuples(st.sampled_from(["A", "B", "b", "C "]),
                          st.sampled_from(["18800101", "18811231", "1882-01-01", "xx", "",
                                           "-188", None]),
                          st.sampled_from(["TMIN", "TMAX", "PRCP", "tmax", " TMAX", None]),
                          values), max_size=60)


def valid_int(text):
    if text is None or not INT.fullmatch(text):
        return None
    v = int(text)
    return v if -2**31 <= v < 2**31 else None


def year_of(date):
    head = (date or "")[:4]
    return int(head) if INT.fullmatch(head) else None


def trunc(total, count):
    q = abs(total) // count
    return float(q if total >= 0 else -q)


def expected_means(data):
    sums = {}
    for station, _, element, value in data:
        v = valid_int(value)
        if element in ("TMIN", "TMAX") and v is not None:
            s = sums.setdefault(station, [0, 0, 0, 0])
            i = 0 if element == "TMIN" else 2
            s[i] += v
            s[i + 1] += 1
    out = {}
    for station, (mn, cn, mx, cx) in sums.items():
        out[station] = (trunc(mn, cn), trunc(mx, cx)) if cn and cx else (None, None)
    return out


def expected_series(data):
    sums = {}
    stations = set()
    for station, date, element, value in data:
        v, y = valid_int(value), year_of(date)
        if element in ("TMIN", "TMAX") and v is not None and y is not None:
            stations.add(station)
            s = sums.setdefault((station, y), [0, 0, 0, 0])
            i = 0 if element == "TMIN" else 2
            s[i] += v
            s[i + 1] += 1
    out = {s: [] for s in stations}
    for (station, year), (mn, cn, mx, cx) in sorted(sums.items()):
        if cn and cx:
            out[station].append((year, trunc(mn, cn), trunc(mx, cx)))
    return out


SCHEMA = "station_id string, obs_date string, element string, value_raw string"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(1, 5))
def test_means_and_series_follow_the_rules(spark, data, parts):
    df = spark.createDataFrame(data, SCHEMA).repartition(parts)
    means = {r.station_id: (r.mean_tmin, r.mean_tmax)
             for r in climate.station_mean_min_max(df).collect()}
    assert means == expected_means(data)
    series = {r.station_id: [tuple(p) for p in r.series]
              for r in climate.station_series(df).collect()}
    assert series == expected_series(data)


# Made-up XHTML trees: nested div, p and a elements, some divs marked as the body
# container in any case, anchors with and without href.
def _tree(depth):
    href = st.from_regex(r"\./[A-Za-z]{1,5}\.html", fullmatch=True)
    leaf = st.tuples(st.just("a"), st.one_of(st.none(), href), st.just(()))
    if depth == 0:
        return leaf
    node = st.tuples(st.sampled_from(["div", "DIV", "p"]),
                     st.sampled_from([None, "bodyContent", "BODYCONTENT", "other"]),
                     st.lists(_tree(depth - 1), max_size=3).map(tuple))
    return st.one_of(leaf, node)


def _render(node):
    tag, attr, children = node
    if tag == "a":
        return f'<a href="{attr}"/>' if attr is not None else "<a name='x'/>"
    ident = f' id="{attr}"' if attr is not None else ""
    return f"<{tag}{ident}>" + "".join(_render(c) for c in children) + f"</{tag}>"


def _expected(node, inside=False):
    tag, attr, children = node
    if tag == "a":
        return [attr] if inside and attr is not None else []
    here = inside or (tag.lower() == "div" and (attr or "").lower() == "bodycontent")
    return [h for c in children for h in _expected(c, here)]
