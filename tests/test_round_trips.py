"""Reports, sketches, models and stream jobs checked by brute force, round trips or stated laws."""

from __future__ import annotations

import collections
import datetime
import json

import numpy as np
import pyarrow.parquet as pq
from postwire.operators import  text
from postwire.plans import generate, reports
from postwire.schema import MESSAGE_SCHEMA
from tests import reference as R
from tests.test_reports import _hashtags


def _iso_weekday(ts) -> int:
    return ts.isoweekday()


def test_weekday_engagement_profile(spark, landed):
    folder, _, _, decoded = landed
    got = {r["weekday"]: r.asDict() for r in reports.weekday_engagement_profile(spark, folder).collect()}
    groups = collections.defaultdict(list)
    for rec in decoded.values():
        if rec["created_at"] is not None:
            groups[_iso_weekday(rec["created_at"])].append(rec)
    assert set(got) == set(groups)
    for day, recs in groups.items():
        likes = [r["likes"] for r in recs if r["likes"] is not None]
        retweets = [r["retweets"] for r in recs if r["retweets"] is not None]
        row = got[day]
        assert row["messages"] == len(recs)
        assert abs(row["avg_likes"] - sum(likes) / len(likes)) < 1e-6 if likes else row["avg_likes"] is None
        assert abs(row["avg_retweets"] - sum(retweets) / len(retweets)) < 1e-6 if retweets else \
            row["avg_retweets"] is None
        popular = sum(1 for r in recs if r["likes"] is not None and r["retweets"] is not None
                      and r["likes"] > 10000 and r["retweets"] > 1000)
        assert row["popular"] == popular


def test_approx_likes_quantiles_within_rank_error(spark, landed):
    folder, _, _, decoded = landed
    got = {r["weekday"]: r.asDict() for r in reports.approx_likes_quantiles(spark, folder).collect()}
    groups = collections.defaultdict(list)
    for rec in decoded.values():
        if rec["created_at"] is not None and rec["likes"] is not None:
            groups[_iso_weekday(rec["created_at"])].append(rec["likes"])
    assert set(got) == set(groups)
    for day, values in groups.items():
        n = len(values)
        assert got[day]["messages"] == n
        for p, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[day][column]
            assert v in values
            assert sum(1 for x in values if x < v) / n <= p + 0.01
            assert sum(1 for x in values if x <= v) / n >= p - 0.01


def test_approx_top_hashtags_within_count_error(spark, landed):
    folder, _, _, decoded = landed
    k = 20
    got = reports.approx_top_hashtags(spark, folder, k).collect()
    texts = [rec["text"] for rec in decoded.values() if rec["text"] is not None]
    n = len(texts)
    exact = collections.Counter()
    for text in texts:
        exact.update(set(_hashtags(text)))
    assert [r["rank"] for r in got] == list(range(1, min(k, len(exact)) + 1))
    assert [r["messages"] for r in got] == sorted((r["messages"] for r in got), reverse=True)
    for r in got:
        assert abs(r["messages"] - exact[r["tag"]]) <= 0.005 * n
    if len(exact) > k:
        kth = sorted(exact.values(), reverse=True)[k - 1]
        must = {t for t, c in exact.items() if c > kth + 0.01 * n}
        assert must <= {r["tag"] for r in got}


def test_message_quality_summary(spark, landed):
    folder, _, distinct, _ = landed
    got = {r["outcome"]: (r["messages"], r["share"]) for r in reports.message_quality_summary(spark, folder).collect()}
    want = collections.Counter(R.reason(row["value"]) or "ok" for row in distinct.values())
    assert {k: v[0] for k, v in got.items()} == dict(want)
    assert abs(sum(v[1] for v in got.values()) - 1) < 1e-9


def test_payload_to_text_keeps_bytes(spark, landed):
    folder, rows, _, _ = landed
    got = collections.Counter((r["partition"], r["offset"], r["text"])
                              for r in reports.payload_to_text(spark, folder).collect())
    want = collections.Counter(
        (row["partition"], row["offset"], None if row["value"] is None else row["value"].decode("utf-8", "replace"))
        for row in rows
    )
    assert got == want


def test_publish_posts_round_trip(spark, sf001):
    published = generate.publish_posts(spark, sf001).collect()
    posts = pq.read_table(f"{sf001}/posts.parquet").to_pylist()
    assert all(r["key"] is None for r in published)
    got = collections.Counter(tuple(R.record(bytes(r["value"]))[f] for f in R.FIELDS) for r in published)
    want = collections.Counter(tuple(p[f] for f in R.FIELDS) for p in posts)
    assert got == want


def test_popular_share_by_author(spark, landed):
    folder, _, _, decoded = landed
    got = {r["author_id"]: (r["messages"], r["popular"], r["popular_share"])
           for r in reports.popular_share_by_author(spark, folder).collect()}
    counts = collections.defaultdict(lambda: [0, 0])
    for rec in decoded.values():
        if rec["author_id"] is not None:
            counts[rec["author_id"]][0] += 1
            counts[rec["author_id"]][1] += R.popular(rec)
    assert got == {a: (m, p, p / m) for a, (m, p) in counts.items()}


def test_hashtag_trends_by_day(spark, landed):
    folder, _, _, decoded = landed
    got = {(r["created_date"], r["tag"]): (r["messages"], r["previous_day"], r["change"])
           for r in reports.hashtag_trends_by_day(spark, folder).collect()}
    daily = collections.Counter()
    for rec in decoded.values():
        if rec["text"] is not None and rec["created_at"] is not None:
            for tag in set(_hashtags(rec["text"])):
                daily[(rec["created_at"].date(), tag)] += 1
    want = {}
    for (day, tag), n in daily.items():
        before = daily.get((day - datetime.timedelta(days=1), tag), 0)
        want[(day, tag)] = (n, before, n - before)
    assert got == want


def test_hashtags_folding_to_one_tag_count_one_message(spark):
    # Made-up messages: "#K" and the Kelvin sign both fold to "k"; "A" with a combining diaeresis
    # folds and normalises to the same tag as the precomposed letter.
    texts = ["#K and #\u212a", "#A\u0308b #\u00e4B", "plain #x"]
    rows = [(None, json.dumps({"text": t}).encode(), "posts-raw", 0, i, datetime.datetime(2025, 6, 30), 0)
            for i, t in enumerate(texts)]
    raw = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {r["tag"]: (r["occurrences"], r["messages"]) for r in text.hashtag_counts(raw).collect()}
    assert got == {"k": (2, 1), "\u00e4b": (2, 1), "x": (1, 1)}
