"""Hashtags and mentions found in message texts.

Extraction uses Java regular expressions inside the JVM (``regexp_extract_all``).
Case folding and Unicode NFC normalisation of hashtags follow Python's rules and
run in an Arrow-batched pandas UDF, but only for messages with a non-ASCII tag;
messages whose tags are all ASCII are folded by Spark's ``lower``. Tags are
folded per message as arrays, so each message lands in exactly one of the two
paths. Tags and mentions are extracted before repeated positions are dropped:
messages without any, and all texts, stay out of that shuffle.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwire.operators.common import decoded_rows, once_per_position
from postwire.schema import POSITION

# '#' not after a letter, digit or underscore, then letters, marks, digits, underscores.
HASHTAG_PATTERN = r"(?<![\p{L}\p{Nd}_])#([\p{L}\p{M}\p{Nd}_]+)"
# '@u' not after a letter, digit or underscore, then ASCII digits.
MENTION_PATTERN = r"(?<![\p{L}\p{Nd}_])@u([0-9]+)"

# The UDF below runs on executors; sending this module's functions by value means
# executors need only pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.ArrayType(T.StringType()))
def fold_tags(tags: pd.Series) -> pd.Series:
    """Each tag of each array lower-cased by Unicode rules, then NFC."""
    return tags.map(lambda arr: [unicodedata.normalize("NFC", t.lower()) for t in arr])


def occurrences(items: str) -> F.Column:
    """An array's items in order as ``item, first``, where ``first`` marks one of each distinct item."""
    ordered = F.sort_array(items)
    return F.transform(ordered, lambda x, i: F.struct(
        x.alias("item"), F.coalesce(x != F.get(ordered, i - 1), F.lit(True)).alias("first")))


def message_hashtags(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per folded tag written in a distinct message: ``keep`` columns, ``tag``, and ``first`` once per message."""
    carried = (*POSITION, *keep)
    found = once_per_position(rows.where(F.col("text").rlike(HASHTAG_PATTERN)).select(
        *carried, F.regexp_extract_all("text", F.lit(HASHTAG_PATTERN), 1).alias("raw")))
    all_ascii = F.forall("raw", lambda t: t.rlike(r"^[\x00-\x7F]*$"))
    ascii_msgs = found.where(all_ascii).select(*carried, F.transform("raw", lambda t: F.lower(t)).alias("tags"))
    other_msgs = found.where(~all_ascii).select(*carried, fold_tags("raw").alias("tags"))
    folded = ascii_msgs.unionByName(other_msgs)
    return folded.select(*keep, F.inline(occurrences("tags"))).withColumnRenamed("item", "tag")


def hashtag_counts(raw: DataFrame) -> DataFrame:
    """Per folded hashtag: every occurrence, and the distinct messages containing it."""
    return message_hashtags(decoded_rows(raw, ("text",))).groupBy("tag").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if("first").alias("messages")
    )


def hashtag_trends_by_day(raw: DataFrame) -> DataFrame:
    """Per UTC creation date and folded hashtag: distinct messages with the tag that day, the
    count on the calendar day before (0 when none) and the change between them.

    Both sides of the day-over-day join are already aggregated to one row per
    (date, tag), so the join shuffles counts, never messages.
    """
    messages = decoded_rows(raw, ("text", "created_at")).where(F.col("created_at").isNotNull())
    dated = messages.withColumn("created_date", F.to_date("created_at"))
    tagged = message_hashtags(dated, ("created_date",))
    daily = tagged.groupBy("created_date", "tag").agg(F.count_if("first").alias("messages"))
    before = daily.select(F.date_add("created_date", 1).alias("created_date"), "tag",
                          F.col("messages").alias("previous_day"))
    joined = daily.join(before, ["created_date", "tag"], "left")
    previous = F.coalesce("previous_day", F.lit(0)).cast("bigint")
    return joined.select("created_date", "tag", "messages", previous.alias("previous_day"),
                         (F.col("messages") - previous).alias("change"))


def mention_occurrences(messages: DataFrame) -> DataFrame:
    """One row per mention: message position, its author, and the mentioned id."""
    found = messages.select(
        *POSITION, "author_id",
        F.explode(F.regexp_extract_all("text", F.lit(MENTION_PATTERN), 1)).alias("digits"),
    )
    return found.select(
        *POSITION, "author_id", F.col("digits").try_cast("decimal(38,0)").try_cast("bigint").alias("mentioned_id")
    ).where(F.col("mentioned_id").isNotNull())


def mention_counts(raw: DataFrame) -> DataFrame:
    """Per mentioned author id: mentions, messages containing it, distinct mentioning authors."""
    digits = F.regexp_extract_all("text", F.lit(MENTION_PATTERN), 1)
    ids = F.filter(F.transform(digits, lambda d: d.try_cast("decimal(38,0)").try_cast("bigint")),
                   lambda i: i.isNotNull())
    found = once_per_position(decoded_rows(raw, ("text", "author_id")).where(F.col("text").rlike(MENTION_PATTERN)).select(
        *POSITION, "author_id", ids.alias("ids")))
    return found.select("author_id", F.inline(occurrences("ids"))).groupBy(F.col("item").alias("mentioned_id")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_if("first").alias("messages"),
        F.countDistinct("author_id").alias("mentioners"),
    )
