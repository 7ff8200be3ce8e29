"""Merging the many small files that a stream leaves in its dated folder.

A stream's file sink writes files for every micro-batch and date. A merge
copies small files of one date together into files of about the target size,
beside the stream's own folder, and then records which files they stand for.
Readers take the merged files and every file that no merge has replaced, so

* rows are never lost, doubled or moved, also when a merge stops midway: its
  files count only once its record is complete, which is a single file;
* the stream may write on meanwhile, and its newer files simply count too;
* replaced files stay on disk for readers that already opened them, until
  whoever owns the folder drops them.

Only lists of files pass through Spark's driver, as for any read; rows don't.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwire.sources.tables import if_present, read_output

DATED_SCHEMA = "value string, created_date date"
TARGET_BYTES = 128 << 20
DATE_FOLDER = "/created_date=([^/]+)/"


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """The files that a read of ``folder`` sees, with their sizes; contents are not read."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    found = if_present(lambda: listing.load(folder).select("path", "length"))
    return spark.createDataFrame([], "path string, length long") if found is None else found


def live_files(spark: SparkSession, output: str) -> DataFrame:
    """``path, length, created_date, merge`` of the files that hold the folder's rows; ``merge`` is null for the stream's own."""
    replaced = read_output(spark, f"{output}-merges", "merge string, path string")
    merged = _files(spark, f"{output}-merged").withColumn("merge", F.regexp_extract("path", "/merge=([^/]+)/", 1))
    complete = merged.join(replaced.select("merge").distinct(), "merge", "left_semi")
    own = _files(spark, output).withColumn("merge", F.lit(None).cast("string"))
    return own.unionByName(complete).join(replaced.select("path"), "path", "left_anti").select(
        "path", "length", F.regexp_extract("path", DATE_FOLDER, 1).alias("created_date"), "merge")


def _rows(spark: SparkSession, output: str, files: list) -> DataFrame:
    """The rows of some live files, with the file each came from."""
    found = spark.createDataFrame([], f"{DATED_SCHEMA}, path string")
    for base, merged in ((output, False), (f"{output}-merged", True)):
        paths = [f["path"] for f in files if (f["merge"] is not None) == merged]
        if paths:
            rows = spark.read.schema(DATED_SCHEMA).option("basePath", base).parquet(*paths)
            found = found.unionByName(rows.select("value", "created_date", F.col("_metadata.file_path").alias("path")))
    return found


def read_dated(spark: SparkSession, output: str) -> DataFrame:
    """All rows of a dated folder, merged or not: ``created_date, value``."""
    return _rows(spark, output, live_files(spark, output).collect()).select("created_date", "value")


def _with_piece(rows: DataFrame, files: list) -> DataFrame:
    """``rows`` with the piece of their date that their file belongs to, counted from 0.

    Pieces are runs of files in path order, so the first file of each says where
    to cut. Only dates above the target size have a second piece: that short list
    goes to every task, and the rows are shuffled once, by date and piece.
    """
    starts: dict[str, dict[int, str]] = {}
    for f in sorted((f for f in files if f["piece"]), key=lambda f: f["path"], reverse=True):
        starts.setdefault(f["created_date"], {})[f["piece"]] = f["path"]
    if not starts:
        return rows.withColumn("piece", F.lit(0))
    cuts = rows.sparkSession.createDataFrame(
        [(date, list(first.values())) for date, first in starts.items()], "_date string, _starts array<string>")
    dated = rows.withColumn("_date", F.regexp_extract("path", DATE_FOLDER, 1)).join(F.broadcast(cuts), "_date", "left")
    passed = F.size(F.filter("_starts", lambda start: start <= F.col("path")))
    return dated.withColumn("piece", F.when(F.col("_starts").isNull(), 0).otherwise(passed))


def merge_dated(spark: SparkSession, output: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge small files until each date has at most one below half of ``target_bytes``; returns how many were replaced."""
    replaced = 0
    before = Window.partitionBy("created_date").orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    date = Window.partitionBy("created_date")
    while True:
        small = live_files(spark, output).where(F.col("length") < target_bytes / 2)
        chosen = small.withColumn("files", F.count("*").over(date)).where("files > 1").withColumn(
            "piece", F.floor(F.coalesce(F.sum("length").over(before), F.lit(0)) / target_bytes)).collect()
        if not chosen:
            return replaced
        merge = uuid.uuid4().hex
        rows = _with_piece(_rows(spark, output, chosen), chosen)
        (rows.repartition("created_date", "piece").select("value", "created_date")
         .write.partitionBy("created_date").parquet(f"{output}-merged/merge={merge}"))
        record = spark.createDataFrame([(merge, f["path"]) for f in chosen], "merge string, path string")
        record.coalesce(1).write.mode("append").parquet(f"{output}-merges")
        replaced += len(chosen)
