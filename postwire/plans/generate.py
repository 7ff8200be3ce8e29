"""Synthetic posts for load tests, and the generate-encode-publish load test itself.

Every value is a seeded hash of (seed, column, row number), so the same
parameters give the same rows whatever the number of partitions or executors,
and a different seed gives different rows. Bounds are inclusive.
"""

from __future__ import annotations

import logging
import time
from datetime import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwire.functions import messages as M
from postwire.operators.common import broadcast_if_small
from postwire.schema import POST_FIELDS
from postwire.session import new_work_dir
from postwire.sources.tables import read_table
from postwire.sources.topics import DirectoryTopic, KafkaTopic

LOG = logging.getLogger(__name__)

# The producer's value ranges, inclusive.
ID_RANGE = (1_000_001, 10_000_000)
AUTHOR_RANGE = (100_001, 1_000_000)
LIKES_RANGE = (1_001, 100_000)
RETWEETS_RANGE = (101, 5_000)
DEFAULT_START = "2015-01-01 00:00:00"
DEFAULT_END = "2025-07-01 00:00:00"


def _draw(seed: int, column: str, modulus: int | Column) -> Column:
    """A uniform draw in 0..modulus-1 from the hash of (seed, column, row_no)."""
    modulus = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(F.xxhash64(F.lit(f"{seed}:{column}"), F.col("row_no")), modulus)


def _uniform(seed: int, column: str, bounds: tuple[int, int]) -> Column:
    low, high = bounds
    return (F.lit(low) + _draw(seed, column, high - low + 1)).cast("int")


def generate_posts(spark: SparkSession, phrases: DataFrame, n: int = 1_000_000, seed: int = 42,
                   start: str = DEFAULT_START, end: str = DEFAULT_END, edited_rate: float = 0.5,
                   partitions: int | None = None) -> DataFrame:
    """``n`` posts with ``row_no`` 0..n-1 and the producer's value rules.

    ``text`` is one of ``phrases`` (columns ``phrase_id, phrase``), each equally
    likely; ``created_at`` is uniform whole seconds in [start, end) as UTC wall
    clock; ``edited`` is true with probability ``edited_rate``.
    """
    numbered = phrases.select(
        (F.row_number().over(Window.orderBy("phrase_id")) - 1).alias("_pick"), F.col("phrase").alias("text")
    )
    # The phrase list is short and fixed; checked before it is broadcast.
    listed = broadcast_if_small(numbered)
    count = numbered.count()
    if count == 0:
        raise ValueError("the phrase list is empty")
    start_ts = F.lit(start).cast("timestamp_ntz")
    span = int((datetime.fromisoformat(end) - datetime.fromisoformat(start)).total_seconds())
    if span <= 0:
        raise ValueError("end must be after start")
    rows = spark.range(0, n, 1, partitions).withColumnRenamed("id", "row_no")
    drawn = rows.select(
        "row_no",
        _uniform(seed, "id", ID_RANGE).alias("id"),
        _draw(seed, "text", count).alias("_pick"),
        _uniform(seed, "author_id", AUTHOR_RANGE).alias("author_id"),
        _uniform(seed, "retweets", RETWEETS_RANGE).alias("retweets"),
        _uniform(seed, "likes", LIKES_RANGE).alias("likes"),
        F.timestamp_add("SECOND", _draw(seed, "created_at", span), start_ts).alias("created_at"),
        (_draw(seed, "edited", 1_000_000) < F.lit(int(round(edited_rate * 1_000_000)))).alias("edited"),
    )
    return drawn.join(listed, "_pick").select("row_no", *POST_FIELDS)


@dataclass
class LoadTestReport:
    messages: int
    seconds: float

    @property
    def per_second(self) -> float:
        return self.messages / self.seconds if self.seconds > 0 else float("nan")


def generate_and_publish(spark: SparkSession, phrases: DataFrame, topic: DirectoryTopic | KafkaTopic,
                         n: int = 1_000_000, seed: int = 42, **options) -> tuple[DataFrame, LoadTestReport]:
    """Generate ``n`` posts, encode them as raw messages and append them to ``topic``, timed."""
    began = time.perf_counter()
    posts = generate_posts(spark, phrases, n, seed, **options)
    value = M.raw_value({f: F.col(f) for f in POST_FIELDS}).cast("binary")
    messages = posts.select(F.lit(None).cast("binary").alias("key"), value.alias("value"), "row_no")
    if isinstance(topic, DirectoryTopic):
        topic.publish(messages, index="row_no")
    else:
        topic.publish(messages)
    report = LoadTestReport(messages=n, seconds=time.perf_counter() - began)
    LOG.info("published %d messages in %.3f s (%.0f/s)", report.messages, report.seconds, report.per_second)
    return messages.select("value"), report


def generated_posts(spark: SparkSession, folder: str, n: int = 1_000_000, seed: int = 42) -> DataFrame:
    """Generate ``n`` posts from the folder's phrase list."""
    return generate_posts(spark, read_table(spark, folder, "phrases"), n=n, seed=seed)


def generated_and_published(spark: SparkSession, folder: str, n: int = 1_000_000, seed: int = 42) -> DataFrame:
    """Load test: generate ``n`` posts and publish them to a new directory topic."""
    topic = DirectoryTopic(new_work_dir(spark, "load-test-topic"))
    generate_and_publish(spark, read_table(spark, folder, "phrases"), topic, n=n, seed=seed)
    return topic.read(spark).select("value")


def publish_posts(spark: SparkSession, folder: str, topic: DirectoryTopic | None = None) -> DataFrame:
    """Encode every posts row as a raw message and append it, unkeyed, to ``topic``; returns what it appended."""
    topic = topic or DirectoryTopic(new_work_dir(spark, "published-topic"))
    posts = read_table(spark, folder, "posts")
    encoded = M.encode_raw(posts).select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary"))
    return topic.publish(encoded)
