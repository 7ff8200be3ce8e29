"""Batch jobs that write: backfill, replay, resume, merge, retention, publish and generation."""

from __future__ import annotations

import collections
import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from postwire.functions import messages as M
from postwire.operators.common import distinct_messages
from postwire.plans import consumer, generate
from postwire.sources.topics import DirectoryTopic, KafkaTopic


def test_backfill_is_idempotent(spark, sf001, tmp_path):
    out = str(tmp_path / "processed")
    first = consumer.process_raw_backfill(spark, sf001, out).count()
    with pytest.raises(AnalysisException):
        consumer.process_raw_backfill(spark, sf001, out)
    again = consumer.process_raw_backfill(spark, sf001, out, replace=True)
    assert again.count() == first
    assert again.select("topic", "partition", "offset").distinct().count() == first


def test_replay_only_touches_its_ranges(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/raw_topic.parquet")
    ranges = {0: (100, 400), 3: (0, 50)}
    got = consumer.replay_offset_range(raw, "posts-raw", ranges, str(tmp_path / "replay"))
    rows = got.collect()
    assert rows and all(r["partition"] in ranges and ranges[r["partition"]][0] <= r["offset"] < ranges[r["partition"]][1]
                        for r in rows)
    chosen = raw.where(consumer.offset_ranges_predicate("posts-raw", ranges))
    assert sorted(rows, key=repr) == sorted(consumer.consume(distinct_messages(chosen)).collect(), key=repr)


def test_resume_from_commit_log(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/raw_topic.parquet")
    log = spark.read.parquet(f"{sf001}/commit_log.parquet")
    out, commits = str(tmp_path / "out"), str(tmp_path / "commits")
    got = consumer.resume_from_commit_log(raw, log, "posts-filter", out, commits)
    resume = {}
    for r in log.where((F.col("query_name") == "posts-filter") & F.col("committed_at").isNotNull()).collect():
        key = (r["topic"], r["partition"])
        resume[key] = max(resume.get(key, r["end_offset"]), r["end_offset"])
    first = {(r["topic"], r["partition"]): r["m"] for r in raw.groupBy("topic", "partition").agg(F.min("offset").alias("m")).collect()}
    starts = {k: resume.get(k, v) for k, v in first.items()}
    rows = got.collect()
    assert all(r["offset"] >= starts[(r["topic"], r["partition"])] for r in rows)
    pending = raw.where(F.lit(False))
    for (topic, part), start in starts.items():
        pending = pending.unionByName(raw.where((F.col("topic") == topic) & (F.col("partition") == part)
                                                & (F.col("offset") >= start)))
    assert sorted(rows, key=repr) == sorted(consumer.consume(pending).collect(), key=repr)
    new_commits = spark.read.parquet(commits)
    assert new_commits.count() == len(starts)
    assert new_commits.where(F.col("committed_at").isNull()).count() == 0


def test_upsert_is_idempotent_under_overlapping_replays(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/raw_topic.parquet")
    early, late = raw.where(F.col("offset") < 1500), raw.where(F.col("offset") >= 1000)
    want = consumer.warehouse_rows(raw).drop("offset_range")
    for order in ([early, late], [late, early, early]):
        table = str(tmp_path / f"warehouse{len(order)}")
        for part in order:
            got = consumer.upsert_processed_posts(part, table)
        assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_purge_in_place_keeps_recent_rows(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    spark.read.parquet(f"{sf001}/raw_topic.parquet").write.parquet(store)
    cutoff = "2025-06-27T00:00:00Z"
    before = spark.read.parquet(store).where(F.col("timestamp") >= F.to_timestamp(F.lit(cutoff))).collect()
    after = consumer.purge_stale_messages(spark, store, store, cutoff).collect()
    assert sorted(after, key=repr) == sorted(before, key=repr)
    assert 0 < len(after) < spark.read.parquet(f"{sf001}/raw_topic.parquet").count()


def test_publish_assigns_dense_offsets_and_round_trips(spark, sf001, tmp_path):
    topic = DirectoryTopic(str(tmp_path / "topic"), partitions=3)
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    encoded = M.encode_raw(posts).select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"))
    topic.publish(encoded)
    topic.publish(encoded)
    landed = topic.read(spark)
    assert landed.count() == 2 * posts.count()
    for r in landed.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                                             F.count(F.lit(1)).alias("n")).collect():
        assert r["lo"] == 0 and r["hi"] == r["n"] - 1
    decoded = M.flatten_record(M.decode_json(landed, keep=())).collect()
    want = collections.Counter(tuple(r) for r in posts.collect())
    assert collections.Counter(tuple(r) for r in decoded) == want + want


def test_generator_is_repeatable_and_in_range(spark, sf001):
    phrases = spark.read.parquet(f"{sf001}/phrases.parquet")
    a = generate.generate_posts(spark, phrases, n=2000, seed=5, partitions=3).orderBy("row_no").collect()
    b = generate.generate_posts(spark, phrases, n=2000, seed=5, partitions=7).orderBy("row_no").collect()
    c = generate.generate_posts(spark, phrases, n=2000, seed=6, partitions=3).orderBy("row_no").collect()
    assert a == b and a != c
    assert [r["row_no"] for r in a] == list(range(2000))
    texts = {r["phrase"] for r in phrases.collect()}
    for r in a:
        assert 1_000_001 <= r["id"] <= 10_000_000 and 100_001 <= r["author_id"] <= 1_000_000
        assert 1_001 <= r["likes"] <= 100_000 and 101 <= r["retweets"] <= 5_000
        assert r["text"] in texts and str(r["created_at"]) >= "2015-01-01" and str(r["created_at"]) < "2025-07-01"


def test_generator_shares(spark, sf001):
    phrases = spark.read.parquet(f"{sf001}/phrases.parquet")
    n = 100_000
    posts = generate.generate_posts(spark, phrases, n=n, seed=42, edited_rate=0.3)
    stats = posts.agg(
        F.avg(F.col("edited").cast("double")).alias("edited"),
        F.avg((F.col("likes") > 50_500).cast("double")).alias("likes_hi"),
        F.avg(F.dayofweek("created_at").between(2, 5).cast("double")).alias("weekday"),
        F.countDistinct("text").alias("phrases"),
    ).first()
    assert abs(stats["edited"] - 0.3) < 0.01
    assert abs(stats["likes_hi"] - 0.5) < 0.01
    assert abs(stats["weekday"] - 4 / 7) < 0.01
    per_phrase = posts.groupBy("text").count().collect()
    assert len(per_phrase) == phrases.count()
    assert all(abs(r["count"] / n - 1 / len(per_phrase)) < 0.01 for r in per_phrase)


def test_generate_and_publish(spark, sf001, tmp_path):
    phrases = spark.read.parquet(f"{sf001}/phrases.parquet")
    topic = DirectoryTopic(str(tmp_path / "topic"))
    values, report = generate.generate_and_publish(spark, phrases, topic, n=3000, seed=9)
    assert report.messages == 3000 and report.seconds > 0
    landed = topic.read(spark)
    assert landed.count() == 3000 and landed.where(F.col("key").isNotNull()).count() == 0
    decoded = collections.Counter(tuple(r) for r in M.flatten_record(M.decode_json(landed, keep=())).collect())
    posts = generate.generate_posts(spark, phrases, n=3000, seed=9).drop("row_no")
    assert decoded == collections.Counter(tuple(r) for r in posts.collect())


def test_kafka_options_use_one_broker_spelling():
    topic = KafkaTopic("broker:9092", "posts-raw", client_options={"linger.ms": 3, "kafka.acks": "1"})
    source, sink = topic.source_options(), topic.sink_options()
    assert source == {"kafka.bootstrap.servers": "broker:9092", "kafka.linger.ms": "3", "kafka.acks": "1",
                      "subscribe": "posts-raw", "startingOffsets": "latest", "failOnDataLoss": "false"}
    assert sink == {"kafka.bootstrap.servers": "broker:9092", "kafka.linger.ms": "3", "kafka.acks": "1",
                    "topic": "posts-raw"}
    assert json.dumps(topic.source_options("earliest")).count("earliest") == 1
    split = KafkaTopic("broker:9092", "posts-raw", min_partitions=64)
    assert split.source_options()["minPartitions"] == "64" and "minPartitions" not in split.sink_options()


def test_audit_processed_reports_each_difference(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_topic.parquet")
    values = [r["value"] for r in consumer.consume(raw, keep=()).collect()]
    counts = collections.Counter(values)
    gone = values[0]
    twice = next(v for v in values if v != gone)
    # The processed topic below is made up for the test: one value lost, one written twice more, one unknown.
    found = [v for v in values if v != gone]
    found += [twice, twice]
    found.append('{"author_id":1}')
    processed = spark.createDataFrame([(v,) for v in found], "value string")
    got = {r["value"]: (r["expected"], r["found"], r["status"])
           for r in consumer.audit_processed(raw, processed).collect()}
    want = {gone: (counts[gone], 0, "missing"), twice: (counts[twice], counts[twice] + 2, "repeated"),
            '{"author_id":1}': (0, 1, "extra")}
    assert got == want
    assert consumer.audit_processed(raw, spark.createDataFrame([(v,) for v in values], "value string")).count() == 0
