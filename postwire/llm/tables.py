"""Small helpers shared by the corpus operators: staged tables and word expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwire.session import new_work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage: work that follows survives a lost executor without
    computing ``df`` again, and several readers share one computation.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str, *order: str) -> DataFrame:
    """``df``, staged, with ``place``: 0, 1, 2 and so on along ``order``, or in any order if none is given.

    Rows are sorted by ranges, and only the row counts of the written parts
    meet in one task.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = staged(df.withColumn("written_at", F.monotonically_increasing_id()), name)
    rows = rows.withColumn("part", F.shiftrightunsigned("written_at", 33))
    counts = rows.groupBy("part").agg(F.count("*").alias("held"))
    before = counts.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    within = F.col("written_at").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(before), "part").withColumn("place", F.col("before") + within).drop("part", "before", "written_at")


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased, so no character changes its place."""
    return F.translate(text, UPPER, UPPER.lower())


def spaced_words(text: Column) -> Column:
    """The runs of characters other than space, tab, line feed, vertical tab, form feed and return."""
    return F.array_remove(F.split(F.translate(text, "\t\n\x0b\f\r", " " * 5), " "), "")
