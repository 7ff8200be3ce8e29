"""Exact duplicates by a tree-merge of sorted digest runs.

Texts are equal when they are identical without ASCII white space. Every input
partition makes one run: its digests in order, each with its row count and the
best row so far, the one with the longest original text and then the smallest
``doc_id``. In each round, groups of up to ``fan`` partitions exchange parts of
their runs: each keeps its own share of the digests, merges what it gets and
retains the best row of each digest. After a number of rounds that grows with
the logarithm of the partitions, every digest has met all its copies.

A digest only merges with one of a text of the same length, and a text with
very many copies crosses each round as one entry per run, so no task ever gets
all copies. Results go back the same way, through the run that holds the row.

Defined cases: null and empty texts and those of white space alone are equal;
of rows that are alike in text length and ``doc_id`` exactly one stays; an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwire.llm.tables import staged

KEY = ["digest", "size"]


def digested(docs: DataFrame) -> DataFrame:
    """Per row: its run, its rank among equal texts, and digest and length of the text without white space."""
    text = F.coalesce("text", F.lit(""))
    bare = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    return docs.select(
        F.spark_partition_id().alias("run"),
        F.struct((-F.char_length(text)).alias("shortness"), "doc_id", F.monotonically_increasing_id().alias("row")).alias("entry"),
        F.sha2(bare, 256).alias("digest"), F.octet_length(bare).alias("size"))


def merged(runs: DataFrame, n_runs: int, fan: int) -> DataFrame:
    """One entry per digest, ``best`` and ``copies``, after rounds of exchanges between ``fan`` partitions each.

    A partition's number is read in base ``fan``. Round r replaces digit r by
    a digit of the digest, so partners differ in that digit only, and at the
    end the number depends on the digest alone.
    """
    share = F.pmod(F.xxhash64("digest"), F.lit(1 << 40))
    step = 1
    while step < n_runs:
        own, due = F.floor(F.col("run") / step) % fan, F.floor(share / step) % fan
        runs = runs.withColumn("run", F.col("run") + (due - own) * step).groupBy("run", *KEY).agg(
            F.min("best").alias("best"), F.sum("copies").alias("copies"))
        step *= fan
    return runs.drop("run")


def marked(docs: DataFrame, fan: int = 32) -> DataFrame:
    """Per row of ``docs``: ``doc_id, digest, keep_id, copies`` and whether it is the row that is ``kept``."""
    rows = staged(digested(docs), "digests")
    runs = rows.groupBy("run", *KEY).agg(F.min("entry").alias("best"), F.count("*").alias("copies"))
    n_runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    whole = merged(runs, n_runs, fan) if n_runs > 1 else runs.drop("run")
    told = runs.select("run", *KEY).join(whole, KEY)
    return rows.join(told, ["run", *KEY]).select(
        F.col("entry")["doc_id"].alias("doc_id"), "digest", F.col("best")["doc_id"].alias("keep_id"), "copies",
        (F.col("entry")["row"] == F.col("best")["row"]).alias("kept"))
