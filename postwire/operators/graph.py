"""Influence in the mention graph: PageRank over author -> mentioned-author edges.

The iteration is a distributed join-and-aggregate per step. Edges carry their
weight ``1 / outdegree(source)``; each step sends rank along edges, adds the
mass of nodes without out-edges spread evenly, and applies damping 0.85. Every
few steps the ranks are checkpointed to the shared folder, which cuts the
lineage and gives a restart point if executors are lost, and convergence is
checked there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwire.operators.common import decoded_rows
from postwire.operators.text import mention_occurrences
from postwire.session import work_root

DAMPING = 0.85


def mention_edges(raw: DataFrame) -> DataFrame:
    """Distinct (src, dst) author pairs from mentions in distinct messages; self-mentions dropped.

    Copies at one position give the same pairs, which the final ``distinct``
    removes anyway, so messages are not de-duplicated first.
    """
    messages = decoded_rows(raw, ("text", "author_id")).where(
        F.col("text").isNotNull() & F.col("author_id").isNotNull()
    )
    mentions = mention_occurrences(messages)
    edges = mentions.select(F.col("author_id").cast("bigint").alias("src"), F.col("mentioned_id").alias("dst"))
    return edges.where(F.col("src") != F.col("dst")).distinct()


def pagerank(edges: DataFrame, damping: float = DAMPING, max_iter: int = 300, tol: float = 1e-12,
             check_every: int = 10) -> DataFrame:
    """PageRank fixed point of ``edges (src, dst)``: ``id, rank``, ranks summing to 1.

    Rank lost at nodes without out-edges is spread evenly, like the teleport
    term; with both uniform, the fixed point is the solution ``x`` of the
    linear iteration ``x = (1 - d) / N + d * sum(x_u / outdeg(u))`` scaled to
    sum 1. That iteration reads the previous ranks once per step, so steps
    chain lazily as one join and one aggregation each; ranks are kept only for
    nodes with incoming edges (the others stay at ``(1 - d) / N``). Every
    ``check_every`` steps the ranks are checkpointed to the shared folder and the
    L1 change of the last step is compared with ``tol``.
    """
    spark = edges.sparkSession
    work_root(spark)
    edges = edges.select("src", "dst").distinct().checkpoint()
    n = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct().count()
    if n == 0:
        return spark.createDataFrame([], "id bigint, rank double")
    base = (1.0 - damping) / n
    outdeg = edges.groupBy("src").agg((1.0 / F.count(F.lit(1))).alias("w"))
    weighted = edges.join(outdeg, "src").repartition("src").checkpoint()

    def step(ranks: DataFrame) -> DataFrame:
        sent = weighted.join(ranks.select(F.col("id").alias("src"), "rank"), "src", "left").select(
            "dst", (F.coalesce("rank", F.lit(base)) * F.col("w")).alias("share")
        )
        return sent.groupBy(F.col("dst").alias("id")).agg((F.lit(base) + damping * F.sum("share")).alias("rank"))

    ranks = spark.createDataFrame([], "id bigint, rank double")
    for done in range(1, max_iter + 1):
        checking = done % check_every == 0 or done == max_iter
        # The check reads the ranks before and after its step, so both are stored.
        previous = ranks.checkpoint() if checking else ranks
        ranks = step(previous)
        if checking:
            ranks = ranks.checkpoint()
            change = ranks.join(previous.select("id", F.col("rank").alias("old")), "id", "full").agg(
                F.sum(F.abs(F.coalesce("rank", F.lit(base)) - F.coalesce("old", F.lit(base))))
            ).first()[0]
            if change is not None and change < tol:
                break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} steps; allow more")
    nodes = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    full = nodes.join(ranks, "id", "left").select("id", F.coalesce("rank", F.lit(base)).alias("rank"))
    # The total, a scalar subquery, scales the ranks to sum 1.
    total = full.agg(F.sum("rank")).scalar()
    return full.select("id", (F.col("rank") / total).alias("rank"))


def mention_influence_rank(raw: DataFrame) -> DataFrame:
    """PageRank of every author in the mention graph."""
    return pagerank(mention_edges(raw)).select(F.col("id").alias("author_id"), "rank")
