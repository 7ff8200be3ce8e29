"""The consumer's batch jobs: backfill, replay, resume, merge, retention and export.

``consume`` is the consumer's transform: decode the payload once, keep posts
created Monday to Thursday (UTC wall clock) with likes > 10000 and retweets >
1000, and encode five fields as JSON. It is a plain DataFrame transform, so the
streaming job in :mod:`postwire.streaming.consumer` uses the very same code.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwire.functions import filters
from postwire.functions import messages as M
from postwire.operators import quality
from postwire.operators.common import once_per_position
from postwire.operators.topic_health import resume_offsets
from postwire.schema import (DEFAULT_DAYS, DEFAULT_LIKES_OVER, DEFAULT_RETWEETS_OVER, FILTER_QUERY,
                             POSITION, PROCESSED_COLUMNS, PROCESSED_SCHEMA)
from postwire.session import new_work_dir, work_root
from postwire.sources.tables import read_messages, read_output, read_table

# Offsets per folder of the merged warehouse table; a merge rewrites only the folders it touches.
WAREHOUSE_RANGE = 1 << 20
# The warehouse table as written: data columns, then the topic, partition and offset_range folders.
WAREHOUSE_SCHEMA_DDL = ("offset bigint, author_id int, created_at timestamp_ntz, likes int, retweets int, "
                        "text string, topic string, partition int, offset_range bigint")


def decoded_fields(messages: DataFrame, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """``keep`` columns plus the five processed fields decoded from ``value``."""
    return M.decode_fields(messages, keep, PROCESSED_COLUMNS)


def consume(messages: DataFrame, keep: tuple[str, ...] = POSITION, days: Iterable[str] = DEFAULT_DAYS,
            likes_over: int = DEFAULT_LIKES_OVER, retweets_over: int = DEFAULT_RETWEETS_OVER) -> DataFrame:
    """The consumer's transform: ``keep`` columns and the processed JSON ``value`` of passing messages."""
    posts = decoded_fields(messages, keep)
    passing = posts.where(filters.popular(F.col("created_at"), F.col("likes"), F.col("retweets"),
                                          days, likes_over, retweets_over))
    value = M.processed_value(*[F.col(c) for c in PROCESSED_COLUMNS])
    return passing.select(*keep, value.alias("value"))


def audit_processed(messages: DataFrame, processed: DataFrame, days: Iterable[str] = DEFAULT_DAYS,
                    likes_over: int = DEFAULT_LIKES_OVER, retweets_over: int = DEFAULT_RETWEETS_OVER) -> DataFrame:
    """Processed values whose count differs from a batch rerun of the consumer over ``messages``.

    The processed topic carries no message position, so both sides are
    compared as multisets of ``value``: one row per differing value with the
    count expected, the count found and a status, ``missing`` (none found),
    ``extra`` (none expected), ``repeated`` (found more often, as a Kafka sink
    may after a restart) or ``short``. Both sides are counted per value with
    map-side partial aggregation before the join, so a value repeated many
    times is one row on each side of it. An empty result means the topic holds
    exactly what the consumer should have written.
    """
    expected = consume(messages, keep=(), days=days, likes_over=likes_over, retweets_over=retweets_over)
    want = expected.groupBy("value").agg(F.count(F.lit(1)).alias("expected"))
    have = processed.select(F.col("value").cast("string").alias("value")).groupBy("value").agg(
        F.count(F.lit(1)).alias("found"))
    joined = want.join(have, "value", "full")
    e = F.coalesce("expected", F.lit(0)).cast("bigint")
    f = F.coalesce("found", F.lit(0)).cast("bigint")
    status = (F.when(f == 0, F.lit("missing")).when(e == 0, F.lit("extra"))
              .when(f > e, F.lit("repeated")).otherwise(F.lit("short")))
    return joined.where(e != f).select("value", e.alias("expected"), f.alias("found"), status.alias("status"))


def consume_distinct(messages: DataFrame) -> DataFrame:
    """The consumer's output with one row per passing topic position.

    Copies at one position are identical, so they pass or fail together: the
    filter runs first and only passing rows, already encoded, cross the
    de-duplication shuffle instead of every raw payload.
    """
    return once_per_position(consume(messages))


def _write_mode(replace: bool) -> str:
    """Replace an existing output folder only when the caller asks for it; otherwise fail on one."""
    return "overwrite" if replace else "errorifexists"


def process_raw_backfill(spark: SparkSession, folder: str, output: str | None = None,
                         replace: bool = False) -> DataFrame:
    """Rerun the consumer over the whole landed topic; each passing position is written once.

    Without ``output`` the rows go to a new folder under the work folder. An
    existing ``output`` is replaced only with ``replace=True``; rerunning that
    way leaves the same rows.
    """
    if output is None:
        output, replace = new_work_dir(spark, "processed-backfill"), True
    raw = read_messages(spark, folder)
    consume_distinct(raw).write.mode(_write_mode(replace)).parquet(output)
    return read_output(spark, output, "topic string, partition int, offset bigint, value string")


def offset_ranges_predicate(topic: str, ranges: Mapping[int, tuple[int, int]]):
    """A filter for ``start <= offset < end`` per named partition, pushed into the Parquet scan."""
    cond = F.lit(False)
    for partition, (start, end) in ranges.items():
        cond = cond | ((F.col("partition") == partition) & (F.col("offset") >= start) & (F.col("offset") < end))
    return (F.col("topic") == topic) & cond


def replay_offset_range(raw: DataFrame, topic: str, ranges: Mapping[int, tuple[int, int]],
                        output: str, replace: bool = False) -> DataFrame:
    """Reprocess the given offset ranges of one topic into ``output``, without a streaming checkpoint.

    Absent offsets are simply not there; partitions not named are skipped. An
    existing ``output`` is replaced only with ``replace=True``.
    """
    chosen = raw.where(offset_ranges_predicate(topic, ranges))
    consume_distinct(chosen).write.mode(_write_mode(replace)).parquet(output)
    return raw.sparkSession.read.parquet(output)


def replay_whole_topic(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Replay every partition of every topic in the landed table over its full offset range."""
    raw = read_messages(spark, folder)
    output = output or new_work_dir(spark, "replay")
    # One row per topic partition.
    bounds = raw.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    topics = sorted({r["topic"] for r in bounds})
    for index, topic in enumerate(topics):
        ranges = {r["partition"]: (r["lo"], r["hi"] + 1) for r in bounds if r["topic"] == topic}
        replay_offset_range(raw, topic, ranges, f"{output}/topic-{index}")
    return spark.read.schema("topic string, partition int, offset long, value string").parquet(
        *[f"{output}/topic-{i}" for i in range(len(topics))]
    ) if topics else spark.createDataFrame([], "topic string, partition int, offset long, value string")


def resume_from_commit_log(raw: DataFrame, commit_log: DataFrame, query_name: str,
                           output: str, commits_out: str) -> DataFrame:
    """Process only messages after the named query's last committed offsets, as one new batch.

    Progress is read from ``commit_log`` and from ``commits_out``, where each
    run appends its own batch. The batch's end offsets are fixed before any
    message is read, and its rows go to a folder named after the batch, so a
    run that stopped before its commit is replaced, not repeated. Uncommitted
    batches are processed again; repeated log rows change nothing.
    """
    spark = raw.sparkSession
    own = read_output(spark, commits_out, commit_log.schema)
    log = commit_log.unionByName(own).where(F.col("query_name") == query_name)
    names = spark.createDataFrame([(query_name,)], "query_name string")
    work_root(spark)  # checkpoint() needs the shared checkpoint folder
    resume = resume_offsets(raw, log, names).checkpoint()
    last = log.where(F.col("committed_at").isNotNull()).agg(F.max("batch_id")).first()[0]
    batch = 0 if last is None else last + 1
    # One row per topic partition (a topic has at most a few thousand), so the offsets are broadcast.
    pending = raw.join(F.broadcast(resume.drop("query_name")), ["topic", "partition"]).where(
        (F.col("offset") >= F.col("resume_offset")) & (F.col("offset") < F.col("log_end")))
    consume(pending).write.mode("overwrite").parquet(f"{output}/batch={batch}")
    commits = resume.where(F.col("resume_offset") < F.col("log_end")).select(
        "query_name", F.lit(batch).cast("bigint").alias("batch_id"), "topic", "partition",
        F.col("resume_offset").alias("start_offset"), F.col("log_end").alias("end_offset"),
        F.current_timestamp().alias("committed_at"))
    commits.write.mode("append").parquet(commits_out)
    return read_output(spark, output, "topic string, partition int, offset bigint, value string").drop("batch")


def warehouse_rows(messages: DataFrame) -> DataFrame:
    """Distinct passing positions with the decoded processed fields (microseconds kept)."""
    posts = decoded_fields(messages)
    passing = posts.where(filters.popular(F.col("created_at"), F.col("likes"), F.col("retweets")))
    # Copies at one position pass or fail together, so only passing rows are de-duplicated.
    distinct = once_per_position(passing)
    return distinct.withColumn("offset_range", F.floor(F.col("offset") / F.lit(WAREHOUSE_RANGE)))


def upsert_processed_posts(messages: DataFrame, table: str) -> DataFrame:
    """Merge passing posts into the warehouse table at ``table``, keyed by message position.

    New positions are inserted and existing ones replaced. The table is
    partitioned by topic, partition and offset range; a merge reads and
    rewrites only the ranges its input touches (dynamic partition overwrite),
    after checkpointing the merged rows so the write never reads what it
    replaces.
    """
    spark = messages.sparkSession
    work_root(spark)  # checkpoint() needs the shared checkpoint folder
    incoming = warehouse_rows(messages).checkpoint()  # read three times below
    layout = ["topic", "partition", "offset_range"]
    columns = [*POSITION, *PROCESSED_COLUMNS, "offset_range"]
    current = read_output(spark, table, WAREHOUSE_SCHEMA_DDL)
    touched = incoming.select(*layout).distinct()
    kept = current.join(touched, layout, "left_semi").join(incoming.select(*POSITION), list(POSITION), "left_anti")
    merged = kept.select(*columns).unionByName(incoming.select(*columns))
    merged = merged.checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*layout).parquet(table))
    return read_warehouse(spark, table)


def read_warehouse(spark: SparkSession, table: str) -> DataFrame:
    return read_output(spark, table, WAREHOUSE_SCHEMA_DDL).select(*POSITION, *PROCESSED_COLUMNS)


def upsert_whole_topic(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the landed topic into a new warehouse table, then replay it once more (a no-op)."""
    table = table or new_work_dir(spark, "warehouse")
    raw = read_messages(spark, folder)
    upsert_processed_posts(raw, table)
    return upsert_processed_posts(raw, table)


# Default retention cutoff, a UTC instant.
DEFAULT_CUTOFF = "2025-06-27T00:00:00Z"


def purge_stale_messages(spark: SparkSession, source: str, target: str, cutoff: str = DEFAULT_CUTOFF,
                         replace: bool = False) -> DataFrame:
    """Rewrite the stored topic at ``source`` into ``target`` without messages older than ``cutoff``.

    Age is judged by broker time only. ``target`` may equal ``source``, which
    is the retention clean-up in place: the kept rows are checkpointed to the
    shared folder first, so the overwrite never reads what it deletes. A
    different, existing ``target`` is replaced only with ``replace=True``. The
    filter reaches the Parquet scan, which skips row groups that are wholly
    older than the cutoff.
    """
    instant = F.to_timestamp(F.lit(cutoff))
    kept = spark.read.parquet(source).where(F.col("timestamp") >= instant)
    in_place = target == source
    if in_place:
        work_root(spark)
        kept = kept.checkpoint()
    kept.write.mode(_write_mode(in_place or replace)).parquet(target)
    return spark.read.parquet(target)


def purge_landed_topic(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Purge the landed raw topic into a new stored copy under the work folder."""
    from postwire.sources.tables import table_path
    if target is None:
        return purge_stale_messages(spark, table_path(folder, "raw_topic"), new_work_dir(spark, "raw-retained"),
                                    replace=True)
    return purge_stale_messages(spark, table_path(folder, "raw_topic"), target)


def normalize_raw_messages(raw: DataFrame) -> DataFrame:
    """Good distinct messages rewritten as canonical JSON (sorted keys, UTC ``Z`` timestamps)."""
    rows = M.with_parsed(raw, (*POSITION, "value")).where(
        quality.bad_reason(F.col("value"), F.col("_p")).isNull()
    )
    canonical = rows.select(*POSITION, M.canonical_value(M.record_from_parsed(F.col("_p"))).alias("value"))
    return once_per_position(canonical)


def decode_processed(values: DataFrame) -> DataFrame:
    """Parse processed-topic JSON values back into the five typed columns."""
    parsed = F.from_json(F.col("value").cast("string"), PROCESSED_SCHEMA,
                         {"timestampNTZFormat": M.PROCESSED_TS_FORMAT})
    return values.select(parsed.alias("_p")).select(*[F.col("_p")[c].alias(c) for c in PROCESSED_COLUMNS])


def decode_processed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read back what the consumer writes for the landed raw topic, as typed columns."""
    raw = read_messages(spark, folder)
    return decode_processed(consume(raw, keep=()))


def resume_filter_consumer(spark: SparkSession, folder: str, query_name: str = FILTER_QUERY) -> DataFrame:
    """Restart the named consumer from its logged progress over the landed topic."""
    raw = read_messages(spark, folder)
    log = read_table(spark, folder, "commit_log")
    work = new_work_dir(spark, "resume")
    return resume_from_commit_log(raw, log, query_name, f"{work}/processed", f"{work}/commits")


def normalize_landed_topic(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_raw_messages(read_messages(spark, folder))


# Reference SQL (DuckDB) for purge_stale_messages with the default cutoff.
PURGE_STALE_MESSAGES_SQL = "SELECT * FROM raw_topic WHERE timestamp >= TIMESTAMPTZ '2025-06-27 00:00:00+00'"


def processed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer's output for the landed raw topic, with each message's position (no writes)."""
    return consume(read_messages(spark, folder))
