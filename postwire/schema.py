"""Schemas and column orders shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields of a post, in the reader's schema order.
POST_FIELDS = ("id", "text", "author_id", "retweets", "likes", "created_at", "edited")

POST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("author_id", T.IntegerType()),
        T.StructField("retweets", T.IntegerType()),
        T.StructField("likes", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("edited", T.BooleanType()),
    ]
)

# The consumer writes these five fields, in this order.
PROCESSED_COLUMNS = ("author_id", "created_at", "likes", "retweets", "text")

PROCESSED_SCHEMA = T.StructType([POST_SCHEMA[c] for c in PROCESSED_COLUMNS])

# Columns of a topic read as a table: the Kafka source's columns, in its order.
MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A message is identified by its position in the topic.
POSITION = ("topic", "partition", "offset")

# The consumer's default predicate: Monday..Thursday, likes > 10000, retweets > 1000.
DEFAULT_DAYS = ("Mon", "Tue", "Wed", "Thu")
DEFAULT_LIKES_OVER = 10000
DEFAULT_RETWEETS_OVER = 1000

# Default topic and consumer names.
RAW_TOPIC = "posts-raw"
PROCESSED_TOPIC = "posts-processed"
FILTER_QUERY = "posts-filter"
ARCHIVE_QUERY = "posts-archive"
