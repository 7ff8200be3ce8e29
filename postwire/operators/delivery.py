"""Producer delivery reports: run summaries, failures, latency and reconciliation.

Copies of a report (same ``report_id``) are identical and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwire.operators.percentiles import nearest_rank
from postwire.schema import POSITION


def distinct_reports(reports: DataFrame) -> DataFrame:
    return reports.dropDuplicates(["report_id"])


def _seconds_between(start, end) -> F.Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def producer_run_summary(reports: DataFrame) -> DataFrame:
    """Per producer run: attempts, deliveries, failures, unreported sends, bytes and throughput."""
    delivered = F.col("error").isNull() & F.col("partition").isNotNull()
    runs = distinct_reports(reports).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(delivered, 1)).alias("delivered"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("failed"),
        F.count(F.when(F.col("reported_at").isNull(), 1)).alias("unreported"),
        F.coalesce(F.sum(F.when(delivered, F.col("value_bytes"))), F.lit(0)).cast("bigint").alias("bytes_delivered"),
        F.min("queued_at").alias("first_queued"),
        F.max("reported_at").alias("last_reported"),
    )
    span = _seconds_between(F.col("first_queued"), F.col("last_reported"))
    rate = F.when(span > 0, F.col("delivered") / span)
    return runs.select("*", rate.alias("msgs_per_sec"))


def delivery_failures_by_error(reports: DataFrame) -> DataFrame:
    """Failed sends per run and exact error text: count, bytes, and how many were never reported."""
    failed = distinct_reports(reports).where(F.col("error").isNotNull())
    return failed.groupBy("run_id", "error").agg(
        F.count(F.lit(1)).alias("failures"),
        F.sum("value_bytes").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("reported_at").isNull(), 1)).alias("never_reported"),
    )


def delivery_throughput_timeline(reports: DataFrame) -> DataFrame:
    """Per run and UTC second of reporting: deliveries, failures and delivered bytes.

    Shows where a producer run slowed down or its client queue filled; reports
    that were never reported have no second and are left out.
    """
    delivered = F.col("error").isNull() & F.col("partition").isNotNull()
    reported = distinct_reports(reports).where(F.col("reported_at").isNotNull())
    return reported.groupBy("run_id", F.date_trunc("second", "reported_at").alias("report_second")).agg(
        F.count(F.when(delivered, 1)).alias("delivered"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("failed"),
        F.coalesce(F.sum(F.when(delivered, F.col("value_bytes"))), F.lit(0)).cast("bigint").alias("bytes_delivered"),
    )


def delivery_reconciliation(reports: DataFrame, raw: DataFrame) -> DataFrame:
    """Successful reports whose message is missing from the landed topic or differs in size."""
    ok = distinct_reports(reports).where(
        F.col("error").isNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull()
    )
    landed = raw.select(*POSITION, F.coalesce(F.octet_length("value"), F.lit(0)).alias("landed_bytes")).dropDuplicates(
        list(POSITION)
    )
    matched = ok.join(landed, list(POSITION), "left")
    status = (
        F.when(F.col("landed_bytes").isNull(), F.lit("missing"))
        .when(F.col("landed_bytes") != F.col("value_bytes"), F.lit("size_mismatch"))
    )
    return matched.select(
        "report_id", "run_id", *POSITION, "value_bytes", status.alias("status")
    ).where(F.col("status").isNotNull())


def delivery_latency_percentiles(reports: DataFrame) -> DataFrame:
    """Per run: reports with an outcome and nearest-rank p50/p95/p99 and max of queue-to-report time."""
    latency = (F.unix_micros("reported_at") - F.unix_micros("queued_at")) / F.lit(1000.0)
    timed = distinct_reports(reports).where(F.col("reported_at").isNotNull()).select(
        "run_id", latency.alias("latency_ms")
    )
    ranks = nearest_rank(timed, ["run_id"], "latency_ms", [50, 95, 99])
    peak = timed.groupBy("run_id").agg(F.max("latency_ms").alias("max_ms"))
    return ranks.join(peak, "run_id").select(
        "run_id", F.col("count").alias("reports"),
        F.col("p50").alias("p50_ms"), F.col("p95").alias("p95_ms"), F.col("p99").alias("p99_ms"), "max_ms",
    )


# Reference SQL (DuckDB) for the reports above, used to test them.
PRODUCER_RUN_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (report_id) * FROM delivery_reports),
s AS (
  SELECT run_id,
         count(*) AS attempts,
         count(*) FILTER (WHERE error IS NULL AND partition IS NOT NULL) AS delivered,
         count(*) FILTER (WHERE error IS NOT NULL) AS failed,
         count(*) FILTER (WHERE reported_at IS NULL) AS unreported,
         coalesce(sum(value_bytes) FILTER (WHERE error IS NULL AND partition IS NOT NULL), 0) AS bytes_delivered,
         min(queued_at) AS first_queued,
         max(reported_at) AS last_reported
  FROM r GROUP BY run_id)
SELECT *,
       CASE WHEN epoch_us(last_reported) - epoch_us(first_queued) > 0
            THEN delivered / ((epoch_us(last_reported) - epoch_us(first_queued)) / 1e6) END AS msgs_per_sec
FROM s
"""

DELIVERY_FAILURES_BY_ERROR_SQL = """
WITH r AS (SELECT DISTINCT ON (report_id) * FROM delivery_reports)
SELECT run_id, error, count(*) AS failures, sum(value_bytes) AS bytes,
       count(*) FILTER (WHERE reported_at IS NULL) AS never_reported
FROM r WHERE error IS NOT NULL GROUP BY run_id, error
"""

DELIVERY_LATENCY_PERCENTILES_SQL = """
WITH r AS (SELECT DISTINCT ON (report_id) * FROM delivery_reports WHERE reported_at IS NOT NULL),
l AS (SELECT run_id, (epoch_us(reported_at) - epoch_us(queued_at)) / 1000.0 AS v FROM r),
o AS (SELECT run_id, v, row_number() OVER (PARTITION BY run_id ORDER BY v) AS rn,
             count(*) OVER (PARTITION BY run_id) AS n FROM l)
SELECT run_id, max(n) AS reports,
       min(v) FILTER (WHERE rn * 100 >= 50 * n) AS p50_ms,
       min(v) FILTER (WHERE rn * 100 >= 95 * n) AS p95_ms,
       min(v) FILTER (WHERE rn * 100 >= 99 * n) AS p99_ms,
       max(v) AS max_ms
FROM o GROUP BY run_id
"""

DELIVERY_THROUGHPUT_TIMELINE_SQL = """
WITH r AS (SELECT DISTINCT ON (report_id) * FROM delivery_reports WHERE reported_at IS NOT NULL)
SELECT run_id, date_trunc('second', reported_at) AS report_second,
       count(*) FILTER (WHERE error IS NULL AND partition IS NOT NULL) AS delivered,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       coalesce(sum(value_bytes) FILTER (WHERE error IS NULL AND partition IS NOT NULL), 0) AS bytes_delivered
FROM r GROUP BY run_id, date_trunc('second', reported_at)
"""

DELIVERY_RECONCILIATION_SQL = """
WITH r AS (SELECT DISTINCT ON (report_id) * FROM delivery_reports
           WHERE error IS NULL AND partition IS NOT NULL AND "offset" IS NOT NULL),
t AS (SELECT DISTINCT topic, partition, "offset", coalesce(octet_length(value), 0) AS landed FROM raw_topic),
m AS (SELECT r.*, t.landed FROM r LEFT JOIN t USING (topic, partition, "offset"))
SELECT report_id, run_id, topic, partition, "offset", value_bytes,
       CASE WHEN landed IS NULL THEN 'missing' ELSE 'size_mismatch' END AS status
FROM m WHERE landed IS NULL OR landed <> value_bytes
"""
