"""Merging what streams stored: same rows, cheaper reads, and no harm from a stop midway or a stream that goes on."""

from __future__ import annotations

import collections
import shutil

import pytest
from pyspark.sql import functions as F

from postwire.plans.consumer import consume
from postwire.streaming import merging


def add_batch(spark, path, batch, rows):
    spark.createDataFrame(rows, "k int, v int").coalesce(1).write.parquet(f"{path}/batch={batch}")


def counted(rows):
    return collections.Counter(r["value"] for r in rows.collect())


def small_files(spark, output, below):
    sizes = merging.live_files(spark, output).where(F.col("length") < below)
    return sizes.groupBy("created_date").count().agg(F.max("count")).first()[0]


def test_merge_shuffles_rows_once_by_date_and_piece(spark, tmp_path):
    output = str(tmp_path / "dated")
    rows = [(f"{day}-{n}", f"2024-05-0{day}") for day in (1, 2) for n in range(40 if day == 1 else 4)]
    typed = spark.createDataFrame(rows, "value string, day string").select("value", F.to_date("day").alias("created_date"))
    for part in range(4):
        typed.where(F.substring_index("value", "-", -1).cast("int") % 4 == part).coalesce(1).write.mode(
            "append").partitionBy("created_date").parquet(output)
    files = merging.live_files(spark, output).orderBy("path").collect()
    # The first day's files make two pieces, the second day's a single one.
    place = {f["path"]: i % 4 // 2 if f["created_date"] == "2024-05-01" else 0 for i, f in enumerate(files)}
    chosen = [f.asDict() | {"piece": place[f["path"]]} for f in files]
    placed = merging._with_piece(merging._rows(spark, output, chosen), chosen)
    found = {(r["path"], r["piece"]) for r in placed.collect()}
    assert found == set(place.items()) and placed.count() == len(rows)
    assert "Exchange hashpartitioning" not in placed._jdf.queryExecution().executedPlan().toString()
