"""Per-author, per-day and per-weekday engagement figures over the landed topic.

Every figure is over distinct messages (one per topic position) decoded with
the fixed post schema. Aggregations are keyed by small domains (dates, hours,
authors) and use Spark's partial aggregation, so a hot author (one account may
write a third of the feed) is combined map-side instead of landing whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwire.functions.filters import above_engagement, on_days, popular
from postwire.operators.common import broadcast_if_small, decoded_messages, decoded_rows, once_per_position
from postwire.operators.percentiles import nearest_rank
from postwire.schema import DEFAULT_DAYS, DEFAULT_LIKES_OVER, DEFAULT_RETWEETS_OVER, POSITION


def iso_weekday(ts) -> F.Column:
    """1 = Monday .. 7 = Sunday, from the wall-clock date of a TIMESTAMP_NTZ."""
    return ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def author_engagement_summary(raw: DataFrame) -> DataFrame:
    """Per author: messages, likes and retweets totals, first and last creation, popular count."""
    posts = decoded_messages(raw, ("author_id", "likes", "retweets", "created_at"))
    is_popular = popular(F.col("created_at"), F.col("likes"), F.col("retweets"))
    return (
        posts.where(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum("likes").cast("bigint").alias("likes_sum"),
            F.sum("retweets").cast("bigint").alias("retweets_sum"),
            F.min("created_at").alias("first_created"),
            F.max("created_at").alias("last_created"),
            _count_if(is_popular).alias("popular"),
        )
    )


def popular_share_by_author(raw: DataFrame, days=DEFAULT_DAYS, likes_over=DEFAULT_LIKES_OVER,
                            retweets_over=DEFAULT_RETWEETS_OVER) -> DataFrame:
    """Per author: distinct messages, how many pass the consumer's full predicate, and that share."""
    posts = decoded_messages(raw, ("author_id", "likes", "retweets", "created_at")).where(
        F.col("author_id").isNotNull()
    )
    is_popular = popular(F.col("created_at"), F.col("likes"), F.col("retweets"), days, likes_over, retweets_over)
    counts = posts.groupBy("author_id").agg(F.count(F.lit(1)).alias("messages"), _count_if(is_popular).alias("popular"))
    return counts.select("author_id", "messages", "popular", (F.col("popular") / F.col("messages")).alias("popular_share"))


def daily_popular_counts(raw: DataFrame, days=DEFAULT_DAYS, likes_over=DEFAULT_LIKES_OVER,
                         retweets_over=DEFAULT_RETWEETS_OVER) -> DataFrame:
    """Per UTC creation date: count, likes and retweets of distinct messages the consumer keeps."""
    posts = decoded_rows(raw, ("likes", "retweets", "created_at"))
    kept = posts.where(popular(F.col("created_at"), F.col("likes"), F.col("retweets"), days, likes_over, retweets_over))
    # Copies pass or fail together, so only passing rows are de-duplicated.
    return popular_day_totals(once_per_position(kept))


def popular_day_totals(kept: DataFrame) -> DataFrame:
    """Daily count and sums of already-filtered posts."""
    return (
        kept.groupBy(F.to_date("created_at").alias("created_date"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum("likes").cast("bigint").alias("likes_sum"),
            F.sum("retweets").cast("bigint").alias("retweets_sum"),
        )
    )


def likes_percentiles(raw: DataFrame, percents=(50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles of likes and retweets over distinct messages.

    One row per metric, also when it has no values (count 0, percentiles null).
    """
    posts = decoded_messages(raw, ("likes", "retweets"))
    values = posts.select(
        F.explode(F.array(
            F.struct(F.lit("likes").alias("metric"), F.col("likes").cast("bigint").alias("v")),
            F.struct(F.lit("retweets").alias("metric"), F.col("retweets").cast("bigint").alias("v")),
        )).alias("m")
    ).select("m.metric", "m.v")
    ranks = nearest_rank(values, ["metric"], "v", list(percents))
    metrics = raw.sparkSession.createDataFrame([("likes",), ("retweets",)], "metric string")
    # Both sides hold at most two rows.
    return metrics.join(F.broadcast(ranks), "metric", "left").select(
        "metric", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), *[f"p{p}" for p in percents]
    )


def weekday_engagement_profile(raw: DataFrame) -> DataFrame:
    """Per weekday of creation: messages, average likes and retweets, popular count."""
    posts = decoded_messages(raw, ("likes", "retweets", "created_at")).where(F.col("created_at").isNotNull())
    return (
        posts.groupBy(iso_weekday(F.col("created_at")).alias("weekday"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.avg("likes").alias("avg_likes"),
            F.avg("retweets").alias("avg_retweets"),
            _count_if(above_engagement(F.col("likes"), F.col("retweets"))).alias("popular"),
        )
    )


def weekday_hour_heatmap(raw: DataFrame) -> DataFrame:
    """Message count and likes per (weekday, hour) of creation."""
    posts = decoded_messages(raw, ("likes", "created_at")).where(F.col("created_at").isNotNull())
    return (
        posts.groupBy(
            iso_weekday(F.col("created_at")).alias("weekday"),
            F.hour("created_at").cast("int").alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum("likes"), F.lit(0)).cast("bigint").alias("likes_sum"),
        )
    )


def likes_histogram(raw: DataFrame) -> DataFrame:
    """Messages per decimal order of magnitude of likes (bucket -1 for negative likes)."""
    likes = decoded_messages(raw, ("likes",)).where(F.col("likes").isNotNull())
    bucket = F.when(F.col("likes") < 0, F.lit(-1)).otherwise(F.length(F.col("likes").cast("string")) - 1)
    counted = likes.groupBy(bucket.cast("int").alias("bucket")).agg(F.count(F.lit(1)).alias("messages"))
    lower = (
        F.when(F.col("bucket") >= 1, F.pow(F.lit(10), F.col("bucket")).cast("bigint"))
        .when(F.col("bucket") == 0, F.lit(0).cast("bigint"))
    )
    return counted.select("bucket", lower.alias("lower"), "messages")


def monthly_active_authors(raw: DataFrame) -> DataFrame:
    """Per creation month: messages, distinct authors, and the top author's share of messages."""
    posts = decoded_messages(raw, ("author_id", "created_at")).where(F.col("created_at").isNotNull())
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    per_author = posts.groupBy(month, "author_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_author.groupBy("month")
        .agg(
            F.sum("n").cast("bigint").alias("messages"),
            F.count("author_id").alias("authors"),
            F.max(F.when(F.col("author_id").isNotNull(), F.col("n"))).alias("top"),
        )
        .select("month", "messages", "authors", (F.col("top") / F.col("messages")).alias("hot_share"))
    )


def top_authors_by_likes(raw: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` authors with the most total likes; ties go to the smaller author id."""
    posts = decoded_messages(raw, ("author_id", "likes")).where(
        F.col("author_id").isNotNull() & F.col("likes").isNotNull()
    )
    totals = posts.groupBy("author_id").agg(
        F.sum("likes").cast("bigint").alias("likes_sum"), F.count(F.lit(1)).alias("messages")
    )
    order = [F.col("likes_sum").desc(), F.col("author_id").asc()]
    # limit() keeps only k rows (a TakeOrderedAndProject), so the ranking window sees k rows.
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "author_id", "likes_sum", "messages"
    )


def latest_post_per_author(raw: DataFrame) -> DataFrame:
    """Each author's most recently created message; ties go to the smaller partition, then offset.

    Uses ``max_by`` in a grouped aggregation rather than a window, so a hot
    author is reduced map-side instead of sorted in one task. Copies at one
    position are identical and the order key includes the position, so copies
    cannot change the pick: the rows are not de-duplicated first, which saves a
    shuffle of the whole topic.
    """
    posts = decoded_rows(raw, ("author_id", "created_at", "likes", "retweets", "text")).where(
        F.col("author_id").isNotNull() & F.col("created_at").isNotNull()
    )
    order_key = F.struct(F.col("created_at"), -F.col("partition"), -F.col("offset"))
    picked = F.struct("created_at", "partition", "offset", "likes", "retweets", "text")
    latest = posts.groupBy("author_id").agg(F.max_by(picked, order_key).alias("m"))
    return latest.select(
        "author_id", "m.created_at", "m.partition", "m.offset", "m.likes", "m.retweets", "m.text"
    )


def filter_selectivity_report(raw: DataFrame) -> DataFrame:
    """How many distinct messages pass each part of the consumer's predicate."""
    posts = decoded_messages(raw, ("likes", "retweets", "created_at"))
    weekday = F.coalesce(on_days(F.col("created_at"), DEFAULT_DAYS), F.lit(False))
    engagement = F.coalesce(above_engagement(F.col("likes"), F.col("retweets")), F.lit(False))
    return posts.agg(
        F.count(F.lit(1)).alias("messages"),
        _count_if(weekday).alias("weekday_pass"),
        _count_if(engagement).alias("engagement_pass"),
        _count_if(weekday & engagement).alias("both_pass"),
    ).select("*", F.try_divide(F.col("both_pass"), F.col("messages")).alias("selectivity"))


def repeated_post_ids(raw: DataFrame) -> DataFrame:
    """Post ids found in two or more distinct messages, with author count and payload sameness."""
    # Payloads are compared by the first half of their SHA-256 digest, taken before the de-duplication shuffle so that
    # 16 bytes per message cross it instead of the payload. Different payloads don't agree in 128 such bits by chance.
    hashed = raw.withColumn("digest", F.substring(F.unhex(F.sha2(F.col("value"), 256)), 1, 16))
    # One sort by these keys finds copies and groups messages. The place spreads the messages of an id that is used
    # all the time; a struct is never null, so messages without an author stay.
    keys = {"id": F.col("id"), "author": F.struct("author_id"), "place": F.xxhash64(*POSITION)}
    posts = decoded_messages(hashed, ("id", "author_id"), extra=("digest",), by=keys)
    # The author is part of the payload, so only payloads of one author can be the same: no digest goes on to the totals per id.
    per_author = posts.groupBy("id", "author").agg(
        F.count(F.lit(1)).alias("n"), (F.min("digest") == F.max("digest")).alias("same"))
    return (
        per_author.groupBy("id")
        .agg(
            F.sum("n").alias("messages"),
            F.count("author.author_id").alias("authors"),
            ((F.count(F.lit(1)) == 1) & F.every("same")).alias("same_payload"),
        )
        .where(F.col("messages") >= 2)
    )


# Text length buckets, in characters: (label, lowest length, highest length).
LENGTH_BUCKETS = (("1-10", 1, 10), ("11-50", 11, 50), ("51-140", 51, 140),
                  ("141-280", 141, 280), ("281-1000", 281, 1000))


def text_length_profile(raw: DataFrame) -> DataFrame:
    """Distribution of decoded text lengths in code points, with null and empty texts."""
    texts = once_per_position(decoded_rows(raw, ("text",)).select(*POSITION, F.char_length("text").alias("length")))
    length = F.col("length")
    bucket = F.when(length.isNull(), F.lit("null")).when(length == 0, F.lit("0"))
    for label, low, high in LENGTH_BUCKETS:
        bucket = bucket.when(length.between(low, high), F.lit(label))
    bucket = bucket.otherwise(F.lit("1001+"))
    return texts.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("messages"), F.max(length).cast("int").alias("max_length")
    )


def phrase_usage(raw: DataFrame, phrases: DataFrame) -> DataFrame:
    """Per phrase of the producer's list: messages whose text equals it exactly, and their authors."""
    posts = decoded_rows(raw, ("text", "author_id"))
    listed = broadcast_if_small(phrases.select("phrase_id", "phrase"))
    matched = once_per_position(posts.join(listed, posts["text"] == listed["phrase"]).select(
        *POSITION, "phrase_id", "author_id"), "phrase_id")
    used = matched.groupBy("phrase_id").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("author_id").alias("authors")
    )
    return (
        phrases.select("phrase_id")
        .join(used, "phrase_id", "left")
        .select(
            "phrase_id",
            F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
            F.coalesce("authors", F.lit(0)).cast("bigint").alias("authors"),
        )
    )
