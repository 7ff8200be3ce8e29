"""Health checks of the landed topic and of the consumers' offset log.

Ordered scans over a topic partition (gaps between offsets, the running maximum
of broker time) are split into fixed-width offset ranges. Each range is sorted
in its own task, and a small per-range summary carries the boundary values
across ranges, so no task has to hold a whole topic partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwire.operators.common import broadcast_if_small, once_per_position
from postwire.schema import POSITION

# Offsets per range for ordered scans; a range is what one task sorts.
OFFSET_RANGE = 1 << 20

PARTITION_KEY = ("topic", "partition")


def _with_range(df: DataFrame, width: int) -> DataFrame:
    return df.withColumn("_range", F.floor(F.col("offset") / F.lit(width)))


def offset_gap_report(raw: DataFrame, range_width: int = OFFSET_RANGE) -> DataFrame:
    """Maximal runs of absent offsets between each partition's smallest and largest offset."""
    offsets = _with_range(raw.select(*POSITION), range_width)
    in_range = Window.partitionBy(*PARTITION_KEY, "_range").orderBy("offset")
    inner = offsets.select(*PARTITION_KEY, "offset", F.lead("offset").over(in_range).alias("next"))
    bounds = offsets.groupBy(*PARTITION_KEY, "_range").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi")
    )
    across = Window.partitionBy(*PARTITION_KEY).orderBy("_range")
    boundary = bounds.select(*PARTITION_KEY, F.col("hi").alias("offset"), F.lead("lo").over(across).alias("next"))
    # Repeated rows give next == offset and so never look like a gap.
    gaps = inner.unionByName(boundary).where(F.col("next") - F.col("offset") > 1)
    return gaps.select(
        *PARTITION_KEY,
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("next") - 1).alias("gap_end"),
        (F.col("next") - F.col("offset") - 1).alias("missing"),
    )


def out_of_order_arrivals(raw: DataFrame, threshold_seconds: float = 60.0,
                          range_width: int = OFFSET_RANGE) -> DataFrame:
    """Messages whose broker time is more than ``threshold_seconds`` behind any earlier offset."""
    rows = _with_range(once_per_position(raw.select(*POSITION, "timestamp")), range_width)
    before = Window.partitionBy(*PARTITION_KEY, "_range").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.select("*", F.max("timestamp").over(before).alias("local_prior"))
    range_max = rows.groupBy(*PARTITION_KEY, "_range").agg(F.max("timestamp").alias("range_max"))
    earlier = Window.partitionBy(*PARTITION_KEY).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = range_max.select(*PARTITION_KEY, "_range", F.max("range_max").over(earlier).alias("carry_in"))
    joined = local.join(broadcast_if_small(carry), [*PARTITION_KEY, "_range"], "left")
    prior = F.greatest("local_prior", "carry_in")
    lag = (F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))) / F.lit(1_000_000.0)
    return joined.select(*POSITION, "timestamp", prior.alias("prior_max"), lag.alias("lag_seconds")).where(
        F.col("lag_seconds") > F.lit(threshold_seconds)
    )


def partition_skew_report(raw: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct messages, offset and time ranges, bytes and share."""
    volume = raw.groupBy(*PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    sized = raw.select(*POSITION, F.coalesce(F.octet_length("value"), F.lit(0)).alias("size"))
    distinct = once_per_position(sized).groupBy(*PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("size").cast("bigint").alias("payload_bytes")
    )
    # One row per topic partition: the share window runs over a handful of rows per topic.
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy("topic"))
    return volume.join(distinct, list(PARTITION_KEY)).select(
        *PARTITION_KEY, "rows", "messages", "min_offset", "max_offset", "first_ts", "last_ts",
        "payload_bytes", share.alias("share"),
    )


def resume_offsets(raw: DataFrame, commit_log: DataFrame, query_names: DataFrame) -> DataFrame:
    """Per query and raw partition: where a restart resumes, and the partition's log end.

    The resume offset is the largest committed ``end_offset``, or the partition's
    smallest offset when the query never committed there. ``query_names`` has
    one ``query_name`` column and holds a handful of consumer names; they reach
    every partition row as one array from a scalar subquery.
    """
    committed = (
        commit_log.where(F.col("committed_at").isNotNull())
        .groupBy("query_name", *PARTITION_KEY)
        .agg(F.max("end_offset").alias("committed_end"))
    )
    parts = raw.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("log_end")
    )
    names = query_names.agg(F.collect_set("query_name")).scalar()
    grid = parts.select("*", F.explode(names).alias("query_name"))
    return grid.join(committed, ["query_name", *PARTITION_KEY], "left").select(
        "query_name", *PARTITION_KEY,
        F.coalesce("committed_end", "first_offset").alias("resume_offset"),
        "log_end",
    )


def consumer_lag(raw: DataFrame, commit_log: DataFrame) -> DataFrame:
    """How far each logged consumer query is behind the raw topic, per partition."""
    names = commit_log.select("query_name").distinct()
    resume = resume_offsets(raw, commit_log, names)
    offsets = once_per_position(raw.select(*POSITION))
    behind = (
        offsets.join(broadcast_if_small(resume.select("query_name", *PARTITION_KEY, "resume_offset")), list(PARTITION_KEY))
        .where(F.col("offset") >= F.col("resume_offset"))
        .groupBy("query_name", *PARTITION_KEY)
        .agg(F.count(F.lit(1)).alias("messages_behind"))
    )
    return resume.join(behind, ["query_name", *PARTITION_KEY], "left").select(
        "query_name", *PARTITION_KEY, "resume_offset", "log_end",
        (F.col("log_end") - F.col("resume_offset")).alias("offset_lag"),
        F.coalesce("messages_behind", F.lit(0)).cast("bigint").alias("messages_behind"),
    )


ENTRY = ("query_name", "batch_id", "topic", "partition")
LOG_COLUMNS = ("query_name", "batch_id", "topic", "partition", "start_offset", "end_offset", "committed_at")


def commit_log_audit(commit_log: DataFrame) -> DataFrame:
    """Findings per offset-log entry: repeated rows, conflicts, uncommitted batches, gaps, overlaps."""
    log = commit_log.select(*LOG_COLUMNS)
    full_rows = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    repeated = (
        full_rows.where(F.col("copies") > 1)
        .groupBy(*ENTRY)
        .agg(F.max("copies").alias("occurrences"))
        .withColumn("finding", F.lit("repeated"))
    )
    per_entry = full_rows.groupBy(*ENTRY).agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max(F.col("committed_at").isNull().cast("int")).alias("has_uncommitted"),
    )
    conflict = per_entry.where(F.col("distinct_rows") > 1).select(
        *ENTRY, F.col("distinct_rows").alias("occurrences"), F.lit("conflict").alias("finding")
    )
    uncommitted = per_entry.where(F.col("has_uncommitted") == 1).select(
        *ENTRY, F.lit(1).cast("bigint").alias("occurrences"), F.lit("uncommitted").alias("finding")
    )
    # The offset log holds a few rows per micro-batch and does not grow with the topic.
    stream = Window.partitionBy("query_name", "topic", "partition").orderBy("batch_id", "start_offset", "end_offset")
    prev_end = F.lag("end_offset").over(stream)
    compared = full_rows.select(*ENTRY, "start_offset", prev_end.alias("prev_end"))
    order_findings = compared.select(
        *ENTRY,
        F.when(F.col("start_offset") > F.col("prev_end"), F.lit("gap"))
        .when(F.col("start_offset") < F.col("prev_end"), F.lit("overlap"))
        .alias("finding"),
    ).where(F.col("finding").isNotNull()).distinct().withColumn("occurrences", F.lit(1).cast("bigint"))
    columns = [*ENTRY, "finding", "occurrences"]
    return (
        repeated.select(*columns)
        .unionByName(conflict.select(*columns))
        .unionByName(uncommitted.select(*columns))
        .unionByName(order_findings.select(*columns))
    )


# Reference SQL (DuckDB) for the checks above, used to test them.
OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM raw_topic),
n AS (SELECT topic, partition, "offset",
             lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt FROM o)
SELECT topic, partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""

OUT_OF_ORDER_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM raw_topic),
p AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM d)
SELECT topic, partition, "offset", timestamp, prior_max,
       (epoch_us(prior_max) - epoch_us(timestamp)) / 1e6 AS lag_seconds
FROM p WHERE (epoch_us(prior_max) - epoch_us(timestamp)) / 1e6 > 60
"""

PARTITION_SKEW_REPORT_SQL = """
WITH v AS (SELECT topic, partition, count(*) AS rows, min("offset") AS min_offset, max("offset") AS max_offset,
                  min(timestamp) AS first_ts, max(timestamp) AS last_ts FROM raw_topic GROUP BY ALL),
d AS (SELECT topic, partition, count(*) AS messages, sum(size) AS payload_bytes
      FROM (SELECT DISTINCT topic, partition, "offset", coalesce(octet_length(value), 0) AS size FROM raw_topic)
      GROUP BY ALL)
SELECT v.topic, v.partition, rows, messages, min_offset, max_offset, first_ts, last_ts, payload_bytes,
       messages / sum(messages) OVER (PARTITION BY v.topic) AS share
FROM v JOIN d USING (topic, partition)
"""

CONSUMER_LAG_SQL = """
WITH q AS (SELECT DISTINCT query_name FROM commit_log),
p AS (SELECT topic, partition, min("offset") AS first_offset, max("offset") + 1 AS log_end
      FROM raw_topic GROUP BY ALL),
c AS (SELECT query_name, topic, partition, max(end_offset) AS committed_end
      FROM commit_log WHERE committed_at IS NOT NULL GROUP BY ALL),
r AS (SELECT q.query_name, p.topic, p.partition, coalesce(c.committed_end, p.first_offset) AS resume_offset, p.log_end
      FROM q CROSS JOIN p LEFT JOIN c ON c.query_name = q.query_name AND c.topic = p.topic
                                     AND c.partition = p.partition),
o AS (SELECT DISTINCT topic, partition, "offset" FROM raw_topic)
SELECT r.query_name, r.topic, r.partition, r.resume_offset, r.log_end, r.log_end - r.resume_offset AS offset_lag,
       (SELECT count(*) FROM o WHERE o.topic = r.topic AND o.partition = r.partition
                                 AND o."offset" >= r.resume_offset) AS messages_behind
FROM r
"""

COMMIT_LOG_AUDIT_SQL = """
WITH f AS (SELECT query_name, batch_id, topic, partition, start_offset, end_offset, committed_at, count(*) AS copies
           FROM commit_log GROUP BY ALL),
rep AS (SELECT query_name, batch_id, topic, partition, 'repeated' AS finding, max(copies) AS occurrences
        FROM f WHERE copies > 1 GROUP BY ALL),
e AS (SELECT query_name, batch_id, topic, partition, count(*) AS n, bool_or(committed_at IS NULL) AS unc
      FROM f GROUP BY ALL),
con AS (SELECT query_name, batch_id, topic, partition, 'conflict' AS finding, n AS occurrences FROM e WHERE n > 1),
unc AS (SELECT query_name, batch_id, topic, partition, 'uncommitted' AS finding, 1 AS occurrences FROM e WHERE unc),
o AS (SELECT query_name, batch_id, topic, partition, start_offset,
             lag(end_offset) OVER (PARTITION BY query_name, topic, partition
                                   ORDER BY batch_id, start_offset, end_offset) AS prev_end FROM f),
gap AS (SELECT DISTINCT query_name, batch_id, topic, partition,
               CASE WHEN start_offset > prev_end THEN 'gap' ELSE 'overlap' END AS finding, 1 AS occurrences
        FROM o WHERE start_offset <> prev_end)
SELECT * FROM rep UNION ALL SELECT * FROM con UNION ALL SELECT * FROM unc UNION ALL SELECT * FROM gap
"""
