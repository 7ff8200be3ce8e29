"""Jobs that write the landed topic anew: cleaned, without some authors, or keyed by author."""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postwire.functions import messages as M
from postwire.operators.common import distinct_messages
from postwire.operators.quality import good_messages
from postwire.schema import MESSAGE_COLUMNS, POSITION
from postwire.session import new_work_dir
from postwire.sources.tables import read_messages, read_output


def written(df: DataFrame, output: str | None, name: str) -> DataFrame:
    """``df`` written to ``output``, which must not exist yet, or to a new folder; then read back."""
    output = output or f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(output)
    return read_output(df.sparkSession, output, df.schema)


def clean_posts(raw: DataFrame) -> DataFrame:
    """One typed row per post really sent: good messages, each distinct payload once, at its first delivery."""
    sent = good_messages(raw).groupBy("value").agg(
        F.min(F.struct("timestamp", *POSITION)).alias("first"), F.countDistinct(*POSITION).alias("deliveries"))
    placed = sent.select("value", *[F.col("first")[c].alias(c) for c in POSITION], F.col("first")["timestamp"].alias("first_seen"), "deliveries")
    return M.decode_fields(placed, (*POSITION, "first_seen", "deliveries"))


def build_clean_posts(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Write the analysts' posts table from the landed topic as its newest version; readers see only that one."""
    table = table or new_work_dir(spark, "clean-posts")
    posts = clean_posts(read_messages(spark, folder))
    posts.write.parquet(f"{table}/version={time.time_ns()}")
    versions = read_output(spark, table, StructType([*posts.schema, StructField("version", LongType())]))
    return versions.where(F.col("version") == versions.agg(F.max("version")).scalar()).drop("version")


def is_one_of(digits: Column, ids: Iterable[int]) -> Column:
    return digits.isin(*[str(i) for i in ids])


def without_authors(raw: DataFrame, author_ids: Iterable[int]) -> DataFrame:
    """Raw rows that don't stem from the given authors, with mentions of them masked as ``@u0``.

    Where a payload's author can't be read, any whole number in it that equals
    an id counts. Payloads are edited byte for byte, whatever their encoding.
    """
    ids = list(author_ids)
    if not ids:
        return raw
    # Latin-1 gives every byte one character, so broken UTF-8 survives.
    text = F.decode("value", "ISO-8859-1")
    author = M.typed_field(F.col("_p"), "author_id")
    numbers = F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0))
    theirs = (F.coalesce(is_one_of(F.col("key").cast("string"), ids), F.lit(False))
              | F.coalesce(author.isin(*ids), F.lit(False))
              | (author.isNull() & F.coalesce(F.exists(numbers, lambda n: is_one_of(n, ids)), F.lit(False))))
    mentioned = F.regexp_extract_all(text, F.lit("@u([0-9]+)"), F.lit(1))

    def known(digits: Column) -> Column:
        """Whether a mention, with or without leading zeros, names one of the authors."""
        return is_one_of(F.regexp_replace(digits, "^0+(?=[0-9])", ""), ids)

    masked = F.zip_with(F.split(text, "@u[0-9]+", -1), mentioned, lambda gap, digits: F.concat(
        gap, F.when(digits.isNull(), "").when(known(digits), "@u0").otherwise(F.concat(F.lit("@u"), digits))))
    value = F.when(F.exists(mentioned, known), F.encode(F.array_join(masked, ""), "ISO-8859-1")).otherwise(F.col("value"))
    kept = M.with_parsed(raw, tuple(raw.columns), fields=("author_id",)).where(~theirs)
    return kept.select(*[value.alias(c) if c == "value" else F.col(c) for c in raw.columns])


def erase_authors(spark: SparkSession, folder: str, author_ids: Iterable[int] = (424242,), output: str | None = None) -> DataFrame:
    """Rewrite the landed topic without the given authors' messages and mentions."""
    return written(without_authors(read_messages(spark, folder), author_ids).select(*MESSAGE_COLUMNS), output, "erased")


# Offsets per block of a source partition, and seconds of arrival per slice of a new one.
OFFSETS, SECONDS = 1 << 14, 60


def keyed_by_author(raw: DataFrame, partitions: int = 5) -> DataFrame:
    """Distinct messages with their author as key, and their place in a topic partitioned by that key.

    Each new partition is in order of arrival. Running values are carried from
    block to block, so no task sorts a whole partition or a busy author. Within
    a slice of time, messages are counted per instant and block: after a
    timestamp far ahead, all later ones of its partition arrive at one instant.
    """
    rows = M.with_parsed(distinct_messages(raw), (*POSITION, "key", "value", "timestamp"), fields=("author_id",))
    author = M.typed_field(F.col("_p"), "author_id").cast("string").cast("binary")
    keyed = rows.select(*POSITION, F.coalesce(author, "key").alias("key"), "value", "timestamp",
                        F.floor(F.col("offset") / OFFSETS).alias("block"))
    source = ["topic", "partition"]
    before = Window.partitionBy(*source).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = keyed.groupBy(*source, "block").agg(F.max("timestamp").alias("latest")).select(
        *source, "block", F.max("latest").over(before).alias("latest"))
    so_far = F.max("timestamp").over(Window.partitionBy(*source, "block").orderBy("offset"))
    spread = F.when(F.col("key").isNull(), F.xxhash64(*POSITION)).otherwise(F.xxhash64("key"))
    arrived = keyed.withColumn("reached", so_far).join(carried, [*source, "block"]).select(
        *POSITION, "block", "key", "value", "timestamp", F.greatest("reached", "latest").alias("arrival"),
        F.pmod(spread, F.lit(partitions)).cast("int").alias("new_partition"))
    timed = arrived.withColumn("slice", F.floor(F.unix_micros("arrival") / (SECONDS * 1_000_000)))
    time, instant = ["new_partition", "slice"], ["arrival", *source, "block"]

    def earlier(keys: list[str], order: list[str]) -> Column:
        """The messages counted in all rows before this one."""
        ahead = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(ahead), F.lit(0))

    instants = timed.groupBy(*time, *instant).agg(F.count("*").alias("n"))
    slices = instants.groupBy(*time).agg(F.sum("n").alias("n")).select(*time, earlier(["new_partition"], ["slice"]).alias("start"))
    starts = instants.select(*time, *instant, earlier(time, instant).alias("ahead")).join(slices, time).select(
        *time, *instant, (F.col("start") + F.col("ahead")).alias("start"))
    inside = F.row_number().over(Window.partitionBy(*time, *instant).orderBy("offset")) - 1
    # Most instants hold one message, so there are too many of them to broadcast.
    return timed.withColumn("inside", inside).join(starts.hint("merge"), [*time, *instant]).select(
        *POSITION, "key", "value", "timestamp", "new_partition", (F.col("start") + F.col("inside")).alias("new_offset"))


def rekey_topic_by_author(spark: SparkSession, folder: str, partitions: int = 5, output: str | None = None) -> DataFrame:
    """Write the landed topic as a new one keyed by author; the old one stays as it is."""
    return written(keyed_by_author(read_messages(spark, folder), partitions), output, "rekeyed")
