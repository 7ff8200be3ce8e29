"""Exact nearest-rank percentiles, checked against sorting in plain Python."""

from __future__ import annotations

import datetime
import math
import random

from postwire.operators import engagement, percentiles
from postwire.schema import MESSAGE_SCHEMA

PERCENTS = [50, 90, 95, 99]


def _brute(values, p):
    ordered = sorted(values)
    return ordered[max(1, math.ceil(len(ordered) * p / 100)) - 1]


def _rows():
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 20))) for _ in range(30_000)]  # one group holds most rows
    rows += [("spread", rng.random() * 1e6) for _ in range(2_000)]
    rows += [("single", 5.0), ("flat", 3.0), ("flat", 3.0), ("flat", 3.0)]
    rows += [("spread", None), ("nulls", None)]
    return rows


def test_two_pass_matches_sorting(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, x double")
    # A coarse sketch makes the brackets wide; the answer must stay exact.
    got = {r["g"]: r for r in percentiles.nearest_rank(df, ["g"], "x", PERCENTS, accuracy=50).collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g]["count"] == len(values)
        for p in PERCENTS:
            assert got[g][f"p{p}"] == _brute(values, p), (g, p)


def test_full_pass_fallback_matches_sorting(spark):
    rows = [(g, x) for g, x in _rows() if x is not None]
    df = spark.createDataFrame(rows, "g string, _v double")
    got = {r["g"]: r for r in percentiles._full_pass(df, ["g"], PERCENTS).collect()}
    groups = {}
    for g, x in rows:
        groups.setdefault(g, []).append(x)
    for g, values in groups.items():
        for p in PERCENTS:
            assert got[g][f"p{p}"] == _brute(values, p)


def test_likes_percentiles_without_values(spark):
    # A made-up topic with one message whose payload has neither likes nor retweets.
    raw = spark.createDataFrame(
        [(None, b'{"id": 1}', "posts-raw", 0, 0, datetime.datetime(2025, 6, 30), 0)], MESSAGE_SCHEMA
    )
    got = sorted(tuple(r) for r in engagement.likes_percentiles(raw).collect())
    assert got == [("likes", 0, None, None, None), ("retweets", 0, None, None, None)]


def test_null_group_is_a_group(spark):
    rows = [(None, float(v)) for v in range(1, 101)] + [("a", 1.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: (r["count"], r["p50"], r["p99"]) for r in percentiles.nearest_rank(df, ["g"], "x", [50, 99]).collect()}
    assert got == {None: (100, 50.0, 99.0), "a": (1, 1.0, 1.0)}
    fallback = {r["g"]: r["p50"] for r in percentiles._full_pass(df.withColumnRenamed("x", "_v"), ["g"], [50]).collect()}
    assert fallback == {None: 50.0, "a": 1.0}
