"""Read-only reports over the pipeline's tables, one function per report.

Each function takes a session and the folder holding the tables
(``raw_topic``, ``posts``, ``phrases``, ``commit_log``, ``delivery_reports``,
``text_labels``) and returns a DataFrame; nothing runs until it is consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwire.functions import filters, messages
from postwire.operators import authors, delivery, engagement, quality, sketches, text, topic_health
from postwire.operators.common import distinct_messages
from postwire.session import new_work_dir
from postwire.sources.tables import read_messages, read_output, read_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_messages(spark, folder)


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


# Message-level transforms of the landed topic.

def payload_to_text(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return raw.select("topic", "partition", "offset", messages.payload_to_text(F.col("value")).alias("text"))


def decode_json(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_json(_raw(spark, folder))


def flatten_record(spark: SparkSession, folder: str) -> DataFrame:
    return messages.flatten_record(messages.decode_json(_raw(spark, folder)))


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_messages(_raw(spark, folder))


# The consumer's filter and projection on typed posts.

def filter_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_weekday(_posts(spark, folder))


def filter_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_engagement(_posts(spark, folder))


def filter_popular_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_popular_weekday(_posts(spark, folder))


def project_processed(spark: SparkSession, folder: str) -> DataFrame:
    return filters.project_processed(_posts(spark, folder))


def encode_processed(spark: SparkSession, folder: str) -> DataFrame:
    return messages.encode_processed(_posts(spark, folder))


def encode_raw(spark: SparkSession, folder: str) -> DataFrame:
    return messages.encode_raw(_posts(spark, folder))


def validate_posts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_posts(_posts(spark, folder))


# Engagement and activity.

def author_engagement_summary(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.author_engagement_summary(_raw(spark, folder))


def daily_popular_counts(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.daily_popular_counts(_raw(spark, folder))


def popular_share_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Per author, the share of their distinct messages the consumer keeps."""
    return engagement.popular_share_by_author(_raw(spark, folder))


def weekday_engagement_profile(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.weekday_engagement_profile(_raw(spark, folder))


def weekday_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.weekday_hour_heatmap(_raw(spark, folder))


def likes_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.likes_histogram(_raw(spark, folder))


def likes_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.likes_percentiles(_raw(spark, folder))


def monthly_active_authors(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.monthly_active_authors(_raw(spark, folder))


def top_authors_by_likes(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return engagement.top_authors_by_likes(_raw(spark, folder), k)


def latest_post_per_author(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.latest_post_per_author(_raw(spark, folder))


def filter_selectivity_report(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.filter_selectivity_report(_raw(spark, folder))


def author_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return authors.author_retention_cohorts(_raw(spark, folder))


def breakout_posts(spark: SparkSession, folder: str) -> DataFrame:
    return authors.breakout_posts(_raw(spark, folder))


def repeated_post_ids(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.repeated_post_ids(_raw(spark, folder))


def text_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.text_length_profile(_raw(spark, folder))


def phrase_usage(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.phrase_usage(_raw(spark, folder), read_table(spark, folder, "phrases"))


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return text.hashtag_counts(_raw(spark, folder))


def hashtag_trends_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily messages per folded hashtag and the change from the day before."""
    return text.hashtag_trends_by_day(_raw(spark, folder))


def mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    return text.mention_counts(_raw(spark, folder))


# Approximate answers.

def approx_distinct_authors_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_authors_by_day(_raw(spark, folder))


def approx_distinct_texts(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_texts(_raw(spark, folder))


def approx_heavy_authors(spark: SparkSession, folder: str, phi: float = 0.01) -> DataFrame:
    return sketches.approx_heavy_authors(_raw(spark, folder), phi)


def approx_likes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_likes_quantiles(_raw(spark, folder))


def approx_top_hashtags(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return sketches.approx_top_hashtags(_raw(spark, folder), k)


# Feed quality.

def quarantine_bad_messages(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Append the bad messages to the quarantine table at ``output`` (by default a new one); returns that table."""
    output = output or new_work_dir(spark, "quarantine")
    bad = quality.quarantine_bad_messages(_raw(spark, folder))
    bad.write.mode("append").parquet(output)
    return read_output(spark, output, bad.schema)


def validate_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_raw_messages(_raw(spark, folder))


def message_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.message_quality_summary(_raw(spark, folder))


def payload_key_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return quality.payload_key_inventory(_raw(spark, folder))


def timestamp_format_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.timestamp_format_profile(_raw(spark, folder))


# Topic and consumer health.

def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return topic_health.offset_gap_report(_raw(spark, folder))


def out_of_order_arrivals(spark: SparkSession, folder: str, threshold_seconds: float = 60.0) -> DataFrame:
    return topic_health.out_of_order_arrivals(_raw(spark, folder), threshold_seconds)


def partition_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    return topic_health.partition_skew_report(_raw(spark, folder))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    return topic_health.consumer_lag(_raw(spark, folder), read_table(spark, folder, "commit_log"))


def commit_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    return topic_health.commit_log_audit(read_table(spark, folder, "commit_log"))


# Producer delivery reports.

def producer_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.producer_run_summary(read_table(spark, folder, "delivery_reports"))


def delivery_failures_by_error(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_failures_by_error(read_table(spark, folder, "delivery_reports"))


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_reconciliation(read_table(spark, folder, "delivery_reports"), _raw(spark, folder))


def delivery_throughput_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, failures and bytes per producer run and second of reporting."""
    return delivery.delivery_throughput_timeline(read_table(spark, folder, "delivery_reports"))


def delivery_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_latency_percentiles(read_table(spark, folder, "delivery_reports"))
