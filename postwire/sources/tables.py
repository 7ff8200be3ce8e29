"""Reading the pipeline's tables from a folder of Parquet files, one per table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None if its path doesn't exist; any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_output(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A job's output folder, read with the schema the job writes.

    A stream that found no input runs no batch and leaves no folder; that
    reads as no rows rather than as an error. Partition columns are part of
    ``schema``.
    """
    found = if_present(lambda: spark.read.schema(schema).parquet(path))
    return spark.createDataFrame([], schema) if found is None else found


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that would leave at least half of the cluster's cores idle.

    A file written as one Parquet row group is read by one task; payload
    decoding is CPU-bound, so such a scan is dealt round-robin over the cores.
    The shuffle only pays when it at least doubles the parallelism, and such a
    scan holds at most half the cores' worth of splits, so it stays cheap.
    Large inputs already scan as many partitions and are left untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


# Column metadata on ``offset`` saying each topic position occurs once and the
# post fields are already decoded into columns of their own names.
DISTINCT_DECODED = "postwire.distinct_decoded"


def mark_distinct_decoded(messages: DataFrame) -> DataFrame:
    """Declare that ``messages`` has one row per position and decoded post-field columns.

    The archive written by the archiving stream is such a table. Operators
    given a marked DataFrame read the stored fields instead of decoding the
    payload, and skip the de-duplication shuffle. The mark is column metadata,
    so it survives selections and filters.
    """
    return messages.withMetadata("offset", {DISTINCT_DECODED: True})


def is_distinct_decoded(messages: DataFrame) -> bool:
    return "offset" in messages.columns and bool(messages.schema["offset"].metadata.get(DISTINCT_DECODED))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive of distinct, decoded messages written by the archiving stream.

    Partitioned by broker date, so a filter on ``broker_date`` prunes folders.
    The result is marked as distinct and decoded, so reports over it neither
    decode payloads again nor shuffle to de-duplicate positions.
    """
    return mark_distinct_decoded(spark.read.parquet(path))


def read_messages(spark: SparkSession, folder: str, name: str = "raw_topic") -> DataFrame:
    """The landed topic ``name`` (Kafka message columns), spread for decoding."""
    return spread(read_table(spark, folder, name))
