"""Approximate answers that stay cheap over the whole topic.

Quantiles use Greenwald-Khanna summaries (``percentile_approx``), which merge
partial sketches across tasks, so the exchange carries one small sketch per task
and group. Per-day distinct authors are counted over (date, author) pairs. Distinct texts are counted as distinct 64-bit fingerprints: one
number per text crosses the shuffle instead of the text, and the only error is
a fingerprint collision, far inside the stated 2%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwire.operators.common import decoded_messages, decoded_rows, once_per_position
from postwire.operators.engagement import iso_weekday
from postwire.operators.text import hashtag_counts
from postwire.schema import POSITION

# GK accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_authors_by_day(raw: DataFrame) -> DataFrame:
    """Per UTC creation date: message count and distinct authors.

    Dates span years and most have few authors, so one small (date, author)
    pair per author and task is less to ship than a sketch per date and task,
    and the counts are exact.
    """
    posts = decoded_messages(raw, ("author_id", "created_at")).where(
        F.col("author_id").isNotNull() & F.col("created_at").isNotNull()
    )
    pairs = posts.groupBy(F.to_date("created_at").alias("created_date"), "author_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("created_date").agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("authors"))


def approx_distinct_texts(raw: DataFrame) -> DataFrame:
    """Exact count of messages with text and an estimate of their distinct texts."""
    texts = once_per_position(decoded_rows(raw, ("text",)).where(F.col("text").isNotNull()).select(
        *POSITION, F.xxhash64("text").alias("fingerprint")))
    per_print = texts.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"))
    return per_print.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("texts"),
    )


def approx_heavy_authors(raw: DataFrame, phi: float = 0.01) -> DataFrame:
    """Authors writing at least ``phi`` of all messages with an author.

    Counting per author with partial aggregation ships one (author, count) pair
    per task and author, which is smaller than any heavy-hitter sketch with the
    required 0.001 share error; so the shares returned are exact.
    """
    posts = decoded_messages(raw, ("author_id",)).where(F.col("author_id").isNotNull())
    counts = posts.groupBy("author_id").agg(F.count(F.lit(1)).alias("n"))
    # The total is a scalar subquery over the per-author counts, so Spark can reuse their exchange.
    total = counts.agg(F.sum("n")).scalar()
    shares = counts.select("author_id", (F.col("n") / total).alias("share"))
    return shares.where(F.col("share") >= phi)


def approx_likes_quantiles(raw: DataFrame) -> DataFrame:
    """Per ISO weekday of creation: message count and likes p50, p90, p99 within 0.0001 rank error."""
    posts = decoded_messages(raw, ("likes", "created_at")).where(
        F.col("likes").isNotNull() & F.col("created_at").isNotNull()
    )
    q = F.percentile_approx("likes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_day = posts.groupBy(iso_weekday(F.col("created_at")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("messages"), q.alias("q")
    )
    return per_day.select(
        "weekday", "messages",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_hashtags(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hashtags in most messages, ranked 1..k (ties by tag)."""
    counts = hashtag_counts(raw)
    order = [F.col("messages").desc(), F.col("tag").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "tag", "messages"
    )
