"""Each corpus operator applied to the whole ``documents`` table of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwire.llm import decontamination, licenses, packing, passages, quality_model, quality_rules, sanitise, secrets, sharding, whitening
from postwire.llm import exact_duplicates as exact
from postwire.llm import near_duplicates as near
from postwire.llm.tables import staged
from postwire.session import new_work_dir
from postwire.sources.tables import read_table

SHARDS = 8


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def quality_rules_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text counts, whether it fails the base limits, and the rule table's verdict."""
    judged = quality_rules.judged(read_table(spark, sf_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def licence_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's licence phrases and notices, with a score for how sure the best finding is."""
    found = licenses.licence_scan(read_table(spark, sf_dir, "documents"))
    base, notices = F.transform("places", lambda p: p["label"]), F.transform("notices", lambda n: n["label"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["first"])).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, notices))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0))).alias("score"))


def shard_assignment(spark: SparkSession, sf_dir: str, maps: str | None = None) -> DataFrame:
    """Every document's shard, with shard sizes near equal in bytes, and its place in that shard.

    ``maps`` is the folder that keeps the versions of the slot map from run to
    run; without one, the run starts from the first map.
    """
    rows = sharding.slotted(read_table(spark, sf_dir, "documents"))
    loads = staged(sharding.slot_loads(rows), "slot-loads")
    slot_map = sharding.advanced_map(spark, maps or new_work_dir(spark, "slot-maps"), loads, SHARDS)
    return sharding.sharded(rows, slot_map, loads).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.col("version").alias("map_version"))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's credentials: counts of the known shapes, their digest, and all spans."""
    found = secrets.secret_scan(read_table(spark, sf_dir, "documents"))
    base = F.filter("findings", lambda s: s["kind"] != "literal")
    return found.select("doc_id", *[count_of("findings", k) for k in ("assign", "access", "hex")],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"),
                        F.coalesce(F.array_max("findings.score"), F.lit(0.0)).alias("score"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's personal data: counts of identifiers, their digest, and all spans to remove."""
    found = sanitise.with_personal_spans(read_table(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(F.col("own")["doc_id"].alias("doc_id"), *[count_of("spans", k) for k in ("email", "ip", "card", "phone")],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces in windows of 4096 tokens, each with a checksum of its ids."""
    pieces = packing.packed(read_table(spark, sf_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("n_tokens").alias("doc_tokens"), "sequence_id", "offset")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near duplicates over 4-word shingles, and whether it is the one to keep."""
    found = near.linked(read_table(spark, sf_dir, "documents"), size=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def held_out() -> Column:
    """One fifth of the documents, by a checksum of their id: never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of being labelled as good, learned without the held-out fifth."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    found = quality_model.scored(read_table(spark, sf_dir, "documents"), labels)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold a question of the ``benchmark`` table, and which."""
    return decontamination.leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The passages that several documents hold, and which copy of each is the one to keep."""
    return passages.repeated_passages(read_table(spark, sf_dir, "documents"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of equal texts, its size, and which document of it stays."""
    found = exact.marked(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "keep_id", F.col("copies").alias("group_size"), "kept", F.col("digest").alias("text_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's whitened coordinates, one row per component, with how well the fit went."""
    found = whitening.whitened(read_table(spark, sf_dir, "embeddings"))
    each = found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")))
    return each.select("vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error")
