"""Shards by virtual slots: rows hash into fixed slots, and a small versioned map sends slots to shards.

A row's slot depends on its ``doc_id`` alone and never changes. Only the map is
edited when shards become uneven or their number changes, so rebalancing moves
whole slots and leaves most rows where they are.

Defined cases: a null text has no bytes and counts 1; a null ``doc_id`` hashes
like any value; repeated rows share a slot and get places of their own; an
empty table gives an empty result. Input columns with clashing names are not
read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwire.sources.tables import if_present

SLOTS = 4096


def slotted(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, its virtual slot, and the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"),
                       (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))


def slot_loads(rows: DataFrame) -> DataFrame:
    """Bytes and rows of each slot in use: never more rows than there are slots."""
    return rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n_rows"))


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 0 of the map: slots dealt to the shards in turn."""
    return spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"),
                                     F.pmod("id", F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("version"))


def rebalanced(slot_map: DataFrame, loads: DataFrame, shards: int, spare: float = 0.1) -> DataFrame:
    """The next version of the map, with shard sizes near equal and most slots unmoved.

    Each shard keeps its largest slots up to ``1 - spare`` of an even share.
    The others, small ones, go one by one, largest first, to the shard with
    the fewest bytes. This one-row fold is over slots, whose number is fixed.
    """
    loaded = slot_map.join(F.broadcast(loads), "virtual_slot", "left").withColumn("bytes", F.coalesce("bytes", F.lit(0)))
    total = loaded.agg(F.sum("bytes")).scalar()
    largest = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    stays = ((F.sum("bytes").over(largest) <= total * (1 - spare) / shards) | (F.col("bytes") == 0)) & (F.col("shard") < shards)
    judged = loaded.withColumn("stays", stays)
    even = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.struct(i.alias("shard"), F.lit(0).cast("long").alias("bytes")))
    entry = F.struct((-F.col("bytes")).alias("order"), "virtual_slot", "shard", "stays", "bytes")
    slots = F.sort_array(F.collect_list(entry))
    kept = F.transform(even, lambda s: F.aggregate(
        F.filter("slots", lambda x: x["stays"] & (x["shard"] == s["shard"])), F.lit(0).cast("long"), lambda a, x: a + x["bytes"]))
    no_moves = F.array().cast("array<struct<virtual_slot:int,shard:int>>")

    def place(state, slot):
        """Give the slot to the emptiest shard."""
        to = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        return F.struct(
            F.transform(state["loads"], lambda b, i: F.when(i == to, b + slot["bytes"]).otherwise(b)).alias("loads"),
            F.concat(state["moves"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), to.alias("shard")))).alias("moves"))

    folded = judged.agg(slots.alias("slots")).select("slots", F.aggregate(
        F.filter("slots", lambda x: ~x["stays"]), F.struct(kept.alias("loads"), no_moves.alias("moves")),
        place, lambda state: state["moves"]).alias("moves"))
    stayed = F.transform(F.filter("slots", lambda x: x["stays"]), lambda x: F.struct(x["virtual_slot"].alias("virtual_slot"), x["shard"].alias("shard")))
    version = slot_map.agg(F.max("version") + 1).scalar()
    return folded.select(F.inline(F.concat(stayed, "moves"))).withColumn("version", version)


def newest_map(spark: SparkSession, folder: str, shards: int) -> DataFrame:
    """The newest map stored in ``folder``, or the first map if there is none yet."""
    stored = if_present(lambda: spark.read.schema("virtual_slot int, shard int, version int").parquet(folder))
    newest = stored.agg(F.max("version")).first()[0] if stored is not None else None
    return first_map(spark, shards) if newest is None else stored.where(F.col("version") == newest)


def advanced_map(spark: SparkSession, folder: str, loads: DataFrame, shards: int) -> DataFrame:
    """Rebalance the newest map of ``folder`` for ``loads`` and store the result there as the next version.

    A version is written once and never changed; of two runs at the same time, one fails.
    """
    slot_map = newest_map(spark, folder, shards)
    version = slot_map.agg(F.max("version")).first()[0] + 1
    rebalanced(slot_map, loads, shards).drop("version").write.parquet(f"{folder}/version={version}")
    return newest_map(spark, folder, shards)


def sharded(rows: DataFrame, slot_map: DataFrame, loads: DataFrame) -> DataFrame:
    """Each slotted row with its shard and its place there, gapless from 0.

    Places come from prefix sums over the slots of a shard and a count within
    each slot, so no task sorts a whole shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(F.broadcast(loads), "virtual_slot").withColumn(
        "start", F.coalesce(F.sum("n_rows").over(before), F.lit(0))).select("virtual_slot", "shard", "version", "start")
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return rows.withColumn("place", F.row_number().over(within) - 1).join(F.broadcast(starts), "virtual_slot").withColumn(
        "place", F.col("start") + F.col("place")).drop("start")
