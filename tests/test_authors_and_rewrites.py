"""Author histories and rewritten topics against plain Python over the landed tables."""

from __future__ import annotations

import collections
import random
import re
from datetime import datetime, timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from postwire.operators.authors import breakout_posts
from postwire.plans import reports, rewrites
from postwire.sources.tables import mark_distinct_decoded
from tests import reference as R


def test_retention_cohorts(spark, landed):
    folder, _, _, decoded = landed
    months = collections.defaultdict(set)
    for r in decoded.values():
        if r["author_id"] is not None and r["created_at"]:
            months[r["author_id"]].add(r["created_at"].year * 12 + r["created_at"].month - 1)
    want = collections.Counter((min(m), x - min(m)) for m in months.values() for x in m)
    got = {(r["cohort"].year * 12 + r["cohort"].month - 1, r["months_since"]): r for r in reports.author_retention_cohorts(spark, folder).collect()}
    assert {k: r["authors"] for k, r in got.items()} == want
    assert all(r["cohort_size"] == want[k[0], 0] and r["retention"] == r["authors"] / r["cohort_size"] for k, r in got.items())


def test_breakout_posts(spark, landed):
    folder, _, _, decoded = landed
    authors = collections.defaultdict(list)
    for at, r in decoded.items():
        if r["author_id"] is not None and r["created_at"] and r["likes"] is not None:
            authors[r["author_id"]].append((r["created_at"], r["likes"], at))
    want = {}
    for posts in authors.values():
        for created, likes, at in posts:
            prior = [n for t, n, _ in posts if created - timedelta(days=90) <= t < created]
            if len(prior) >= 3 and likes * len(prior) > 2 * sum(prior):
                want[at] = (len(prior), sum(prior))
    got = reports.breakout_posts(spark, folder).collect()
    assert {(r["topic"], r["partition"], r["offset"]): (r["prior_messages"], r["prior_likes"]) for r in got} == want
    assert len(got) == len(want)


def test_breakout_posts_at_the_edges_of_the_span(spark):
    """Made-up messages around hour and day boundaries, some copied, some without an author, time or likes."""
    start, hour = datetime(1969, 12, 30), timedelta(hours=1)
    edges = [day * 24 * hour + h * hour + timedelta(microseconds=us) for day in range(5) for h in (0, 1, 23) for us in (-1, 0, 1)]
    rng = random.Random(7)
    posts = [(rng.choice([1, 1, 2, None]), start + rng.choice(edges), rng.choice([0, 1, 5, 50, -3, None])) for _ in range(400)]
    posts += [(1, None, 9)] * 5
    stored = [("t", i % 3, i, a, t, n) for i, (a, t, n) in enumerate(posts)]
    want = set()
    for *at, author, created, likes in stored:
        if None not in (author, created, likes):
            prior = [n for a, t, n in posts if a == author and t and n is not None and created - timedelta(days=1) <= t < created]
            if len(prior) >= 3 and likes * len(prior) > 2 * sum(prior):
                want.add((*at, author, created, likes, len(prior), sum(prior)))
    assert want
    distinct = spark.createDataFrame(stored, "topic string, partition int, offset long, author_id int, created_at timestamp_ntz, likes int")
    value = F.to_json(F.struct("author_id", "created_at", "likes"), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"})
    raw = distinct.select("topic", "partition", "offset", value.cast("binary").alias("value"))
    for messages in (raw.union(raw.where("offset % 4 = 0")), mark_distinct_decoded(distinct)):
        got = [tuple(r) for r in breakout_posts(messages, span_days=1).collect()]
        assert len(got) == len(want) and set(got) == want


def test_clean_posts(spark, landed, tmp_path):
    folder, rows, _, _ = landed
    sent = collections.defaultdict(set)
    for r in rows:
        if R.reason(r["value"]) is None:
            sent[r["value"]].add((r["timestamp"], r["topic"], r["partition"], r["offset"]))
    want = {(*min(at)[1:], len(at), *R.record(value).values()) for value, at in sent.items()}
    for _ in range(2):  # a second run replaces the first one's rows
        got = rewrites.build_clean_posts(spark, folder, str(tmp_path)).drop("first_seen").collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_erased_authors_leave_no_trace(spark, landed):
    folder, rows, _, _ = landed

    def erased(row):
        """The row without author 424242, or None."""
        author, value = R.record(row["value"])["author_id"], row["value"]
        if row["key"] == b"424242" or author == 424242 or (author is None and b"424242" in re.findall(rb"[0-9]+", value or b"")):
            return None
        return row["partition"], row["offset"], value and re.sub(rb"@u0*424242(?![0-9])", b"@u0", value)

    want = collections.Counter(e for e in map(erased, rows) if e)
    got = rewrites.erase_authors(spark, folder)
    assert collections.Counter((r["partition"], r["offset"], r["value"] and bytes(r["value"])) for r in got.collect()) == want
    assert sorted(map(str, rewrites.without_authors(got, [424242]).collect())) == sorted(map(str, got.collect()))


def test_erasing_keeps_broken_bytes(spark):
    # Made-up payload that is not valid UTF-8 and mentions ids that only resemble the erased one.
    raw = spark.createDataFrame([(None, bytearray(b'{"author_id":5,"text":"\xff@u0042 @u420 x@u42"}'), "t", 0, 1)],
                                "key binary, value binary, topic string, partition int, offset long")
    assert bytes(rewrites.without_authors(raw, [42]).first()["value"]) == b'{"author_id":5,"text":"\xff@u0 @u420 x@u0"}'


def test_rekeyed_topic_keeps_authors_in_order(spark, landed):
    folder, _, distinct, decoded = landed
    arrival, latest = {}, {}
    for at in sorted(distinct):
        latest[at[:2]] = max(latest.get(at[:2], distinct[at]["timestamp"]), distinct[at]["timestamp"])
        arrival[at] = latest[at[:2]]
    keys, partitions = collections.defaultdict(list), collections.defaultdict(list)
    for r in rewrites.rekey_topic_by_author(spark, folder).collect():
        at, author = (r["topic"], r["partition"], r["offset"]), decoded[r["topic"], r["partition"], r["offset"]]["author_id"]
        assert (r["key"] and bytes(r["key"])) == (distinct[at]["key"] if author is None else str(author).encode())
        partitions[r["new_partition"]].append(r["new_offset"])
        if r["key"] is not None:
            keys[bytes(r["key"])].append((r["new_partition"], r["new_offset"], (arrival[at], at)))
    assert sum(map(len, partitions.values())) == len(distinct)
    assert all(sorted(offsets) == list(range(len(offsets))) for offsets in partitions.values())
    for rows in keys.values():
        assert len({p for p, _, _ in rows}) == 1
        order = [a for _, _, a in sorted(rows)]
        assert order == sorted(order)


def test_rekeying_spreads_messages_that_arrive_at_one_instant(spark, monkeypatch):
    assert rewrites.OFFSETS <= 1 << 16  # a block's payloads are sorted in one task
    monkeypatch.setattr(rewrites, "OFFSETS", 4)
    # Made-up topic whose second message of partition 0 bears a time far ahead of all others.
    times = {(p, o): 10**6 * (9000 if (p, o) == (0, 1) else 100 * o + p) for p in range(2) for o in range(30)}
    raw = spark.createDataFrame([(None, bytearray(b'{"author_id":7}'), "t", p, o, t) for (p, o), t in times.items()],
                                "key binary, value binary, topic string, partition int, offset long, micros long")
    rekeyed = rewrites.keyed_by_author(raw.withColumn("timestamp", F.timestamp_micros("micros")), 3)
    arrival = {(p, o): max(times[p, i] for i in range(o + 1)) for p, o in times}
    got = sorted((r["new_offset"], r["partition"], r["offset"]) for r in rekeyed.collect())
    assert got == [(i, *at) for i, at in enumerate(sorted(times, key=lambda at: (arrival[at], at)))]
    numbering = [line for line in rekeyed._jdf.queryExecution().executedPlan().toString().splitlines() if "row_number()" in line]
    assert numbering and all("block#" in line.split("windowspecdefinition(")[1].split(" ASC")[0] for line in numbering)
