"""Reusable operators against brute-force Python versions on small built rows."""

import random

from pyspark.sql import functions as F

from panel_analytics.operators import (
    keep_first, keep_largest, pivot_count, pivot_sum, running_sum, trailing_days,
)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is not None, v) for v in t])


def _nulls_first(t):
    return [(v is not None, v) for v in t]


def _make(n=300, seed=7):
    rnd = random.Random(seed)
    return [
        (rnd.choice(["a", "b", "B", None]), rnd.choice([1, 2, 3]),
         rnd.choice([None, 5, 6, 7]), rnd.choice([None, "x", "y"]))
        for _ in range(n)
    ]


def test_keep_first_and_largest_match_sorting(spark):
    rows = _make()
    df = spark.createDataFrame(rows, "k string, g long, o long, t string")
    groups = {}
    for r in rows:
        groups.setdefault((r[0], r[1]), []).append(r)
    first = sorted((min(v, key=lambda r: _nulls_first(r[2:])) for v in groups.values()),
                   key=_nulls_first)
    assert _rows(keep_first(df, ["k", "g"], ["o", "t"])) == first

    def largest_key(r):
        return [(v is not None, v) for v in r[2:]]
    largest = sorted((max(v, key=largest_key) for v in groups.values()), key=_nulls_first)
    assert _rows(keep_largest(df, ["k", "g"], ["o", "t"])) == largest


def test_pivots_give_zero_for_empty_cells(spark):
    df = spark.createDataFrame(
        [("a", 1, 2.0), ("a", 1, 3.0), ("a", 3, 1.0), ("b", None, 4.0), ("c", 9, 1.0)],
        "k string, p long, v double")
    counts = {r.k: tuple(r)[1:] for r in pivot_count(df, ["k"], "p", [1, 2, 3]).collect()}
    assert counts == {"a": (2, 0, 1), "b": (0, 0, 0), "c": (0, 0, 0)}
    sums = {r.k: tuple(r)[1:] for r in pivot_sum(df, ["k"], "p", [1, 2, 3], "v").collect()}
    assert sums == {"a": (5.0, 0.0, 1.0), "b": (0.0, 0.0, 0.0), "c": (0.0, 0.0, 0.0)}


def test_running_sum_shares_ties_and_trailing_window_counts_calendar_days(spark):
    import datetime as dt

    days = [dt.date(2021, 1, d) for d in (1, 2, 2, 5, 9, 10)]
    vals = [1, 2, 3, None, 5, 6]
    df = spark.createDataFrame([("x", d, v) for d, v in zip(days, vals)], "k string, d date, v long")
    out = df.select("d", "v", running_sum("v", ["k"], "d").alias("run"),
                    F.sum("v").over(trailing_days(["k"], "d", 7)).alias("week"))
    got = sorted((r.d.day, r.v, r.run, r.week) for r in out.collect()
                 if r.v is not None or r.d.day == 5)
    assert got == [(1, 1, 1, 1), (2, 2, 6, 6), (2, 3, 6, 6), (5, None, 6, 6),
                   (9, 5, 11, 5), (10, 6, 17, 11)]
