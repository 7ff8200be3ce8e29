"""Restarts, rare timestamps and repeated runs: nothing is lost, repeated or shifted."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postwire.functions.timestamps import text_to_utc_ntz
from postwire.plans import consumer, generate, reports
from postwire.schema import MESSAGE_SCHEMA
from postwire.session import work_root
from postwire.sources.tables import if_present
from postwire.sources.topics import DirectoryTopic, KafkaTopic


def messages(spark, values, start=0, micros=1_750_000_000_000_000):
    """Invented messages on partition 0 of a raw topic."""
    rows = [(None, v.encode(), "posts-raw", 0, start + i, micros, 0) for i, v in enumerate(values)]
    plain = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, at long, timestampType int")
    return plain.withColumn("timestamp", F.timestamp_micros("at")).select(*MESSAGE_SCHEMA.fieldNames())


@pytest.mark.parametrize("text, expected", [
    ("2025-06-01T12:00:00+23:00", dt.datetime(2025, 5, 31, 13)),
    ("2025-06-01T12:00:00-18:30", dt.datetime(2025, 6, 2, 6, 30)),
    ("2025-06-01T12:00:00Z", dt.datetime(2025, 6, 1, 12)),
    ("2025-06-01T12:00:00Z\n", None),
    ("2025-06-01T12:00:00+24:00", None),
])
def test_created_at_text(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(text_to_utc_ntz(F.col("t"))).first()[0] == expected


def test_second_resume_adds_nothing(spark, sf001, tmp_path):
    raw, log = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("raw_topic", "commit_log"))
    out, commits = str(tmp_path / "out"), str(tmp_path / "commits")
    first = consumer.resume_from_commit_log(raw, log, "posts-filter", out, commits).count()
    assert first and consumer.resume_from_commit_log(raw, log, "posts-filter", out, commits).count() == first


def test_publish_and_quarantine_with_earlier_rows(spark, sf001, tmp_path):
    topic = DirectoryTopic(str(tmp_path / "topic"))
    posts = spark.read.parquet(f"{sf001}/posts.parquet").count()
    assert [generate.publish_posts(spark, sf001, topic).count() for _ in range(2)] == [posts, posts]
    assert topic.read(spark).count() == 2 * posts
    table = str(tmp_path / "quarantine")
    once = reports.quarantine_bad_messages(spark, sf001, table).count()
    assert once and reports.quarantine_bad_messages(spark, sf001, table).count() == 2 * once


def test_generator_makes_a_million_by_default(spark, sf001):
    assert generate.generated_posts(spark, sf001).count() == 1_000_000


def test_start_position_of_kafka_jobs():
    topic = KafkaTopic("broker:9092", "posts-raw", starting_offsets="earliest")
    assert topic.source_options()["startingOffsets"] == "earliest"
    assert topic.source_options("latest")["startingOffsets"] == "latest"


def test_only_a_missing_path_counts_as_empty(spark, tmp_path):
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not Parquet")  # made up: a damaged file
    assert if_present(lambda: spark.read.parquet(str(tmp_path / "none"))) is None
    with pytest.raises(Exception, match="FOOTER|footer|Parquet"):
        if_present(lambda: spark.read.parquet(str(tmp_path / "broken")))


def test_cluster_without_shared_folder_is_refused():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(Session())
