"""Authors over time: who keeps posting, and which posts stand out from an author's own history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postwire.functions.timestamps import ntz_to_micros
from postwire.operators.common import decoded_messages, decoded_rows
from postwire.schema import POSITION

HOUR, DAY = 3_600_000_000, 86_400_000_000  # in microseconds


def author_retention_cohorts(raw: DataFrame) -> DataFrame:
    """Per month of authors' first posts and month since: how many still post, and their share.

    Authors are reduced to their distinct months before the shuffle, so copies
    change nothing and a busy author is one short array.
    """
    posts = decoded_rows(raw, ("author_id", "created_at")).where("author_id is not null and created_at is not null")
    months = posts.groupBy("author_id").agg(F.collect_set(F.trunc(F.to_date("created_at"), "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    since = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    counts = active.groupBy("cohort", since.cast("int").alias("months_since")).agg(F.count("*").alias("authors"))
    # Every author is active in the month they start, so that row holds the cohort's size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("authors"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("authors") / F.col("cohort_size"))


def _sum_between(value: str, window: WindowSpec, first: int, last: int) -> Column:
    """``value`` summed over the range from ``first`` to ``last`` around each row of a window.

    This is the difference of two running totals, which grow row by row; a range
    that moves at both ends would be summed anew for every row.
    """
    def up_to(end: int) -> Column:
        return F.coalesce(F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, end)), F.lit(0))

    return up_to(last) - up_to(first - 1)


def breakout_posts(raw: DataFrame, span_days: int = 90, min_prior: int = 3, factor: int = 2) -> DataFrame:
    """Messages with more than ``factor`` times the likes their author averaged in the ``span_days`` before.

    The span before a message holds parts of two hours, its own and the one
    ``span_days`` earlier, and all hours between them whole. Hours ``span_days``
    apart share a slot, and messages are shuffled once, by author and slot. That
    is enough to count the two parts; for the hours between, only totals per
    hour are shuffled. So no task ever holds all messages of one author.
    There are about as many hours as messages, which Spark's estimate before the
    run misses; the merge hint keeps it from sending them all to every machine.
    """
    span, span_hours = span_days * DAY, span_days * 24
    at = ntz_to_micros(F.col("created_at"))
    hour = F.call_function("div", at - F.pmod(at, F.lit(HOUR)), F.lit(HOUR))  # counted from the epoch

    def slot_of(hours: Column) -> Column:
        return F.pmod(hours, F.lit(span_hours))

    # Messages without a time are spread by position and left out after the shuffle: a test before it decodes every time twice.
    slot = F.coalesce(slot_of(hour), F.xxhash64(*POSITION))
    posts = decoded_messages(raw, ("author_id", "created_at", "likes"), by={"author_id": F.col("author_id"), "slot": slot}).where(
        "created_at is not null and likes is not null").select("*", at.alias("at"), F.lit(1).alias("n"))

    in_slot = Window.partitionBy("author_id", "slot").orderBy("at")
    partly = posts.select("*", _sum_between("n", in_slot, -span, -1).alias("n_partly"),
                          _sum_between("likes", in_slot, -span, -1).alias("liked_partly"))

    # The slot follows from the hour, so it is made behind each shuffle instead of crossing it.
    by_hour = Window.partitionBy("author_id").orderBy("hour")
    hours = posts.groupBy("author_id", "slot", hour.alias("hour")).agg(F.sum("n").alias("n"), F.sum("likes").alias("liked")).drop("slot")
    whole = hours.select("author_id", "hour",
                         _sum_between("n", by_hour, 1 - span_hours, -1).alias("n_whole"),
                         _sum_between("liked", by_hour, 1 - span_hours, -1).alias("liked_whole"),
                         _sum_between("n", by_hour, -span_hours, 0).alias("n_most"))
    # n_most counts all these hours whole, with the message itself: most authors post too seldom to go on.
    busy_slot = slot_of(F.col("hour"))
    busy = whole.where(F.col("n_most") > min_prior).drop("n_most").repartition("author_id", busy_slot).withColumn("slot", busy_slot)

    # An author's slot has one hour per span, so a message meets few hours before its own is found.
    began = F.col("hour") * HOUR
    own_hour = F.col("at").between(began, began + (HOUR - 1))
    history = partly.join(busy.hint("merge"), ["author_id", "slot"]).where(own_hour).select(
        *POSITION, "author_id", "created_at", "likes",
        (F.col("n_partly") + F.col("n_whole")).alias("prior_messages"),
        (F.col("liked_partly") + F.col("liked_whole")).alias("prior_likes"))
    return history.where((F.col("prior_messages") >= min_prior)
                         & (F.col("likes") * F.col("prior_messages") > factor * F.col("prior_likes")))
