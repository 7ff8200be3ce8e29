"""The negativity classifier, author clusters and PageRank."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from postwire.operators import graph, negativity


def _auc(labels, scores) -> float:
    ranks = pd.Series(scores).rank(method="average").to_numpy()
    y = np.asarray(labels).astype(bool)
    pos, neg = y.sum(), (~y).sum()
    return (ranks[y].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_scoring_is_consistent(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/text_labels.parquet")
    model = negativity.train(labels)
    scored = negativity.score_messages(model, spark.read.parquet(f"{sf001}/raw_topic.parquet"))
    rows = scored.join(
        spark.read.parquet(f"{sf001}/raw_topic.parquet").select("topic", "partition", "offset", "value"),
        ["topic", "partition", "offset"]).toPandas()
    assert rows["score"].between(0, 1).all()
    assert (rows["negative"] == (rows["score"] >= 0.5)).all()
    own = model.transform(negativity.labelled(labels))
    p = own.select("negative", negativity.negative_probability(own).alias("s")).toPandas()
    assert _auc(p["negative"], p["s"]) >= 0.80


def test_pagerank_matches_power_iteration(spark):
    # A small made-up graph with a node without out-edges and a cycle.
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (5, 3), (1, 4)], "src long, dst long")
    got = {r["id"]: r["rank"] for r in graph.pagerank(edges).collect()}
    ids = sorted(got)
    n = len(ids)
    out = {1: [2, 4], 2: [3], 3: [1, 4], 5: [3]}
    x = np.full(n, 1 / n)
    for _ in range(2000):
        lost = sum(x[ids.index(v)] for v in ids if v not in out)
        new = np.full(n, 0.15 / n + 0.85 * lost / n)
        for s, ds in out.items():
            for d in ds:
                new[ids.index(d)] += 0.85 * x[ids.index(s)] / len(ds)
        x = new
    assert max(abs(got[v] - x[ids.index(v)]) for v in ids) < 1e-10
    assert abs(sum(got.values()) - 1) < 1e-12


def test_mention_graph_edges(spark, sf001):
    edges = graph.mention_edges(spark.read.parquet(f"{sf001}/raw_topic.parquet"))
    assert edges.where(F.col("src") == F.col("dst")).count() == 0
    assert edges.count() == edges.distinct().count() > 0


def test_training_without_labels_says_so(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/text_labels.parquet").limit(0)
    with pytest.raises(ValueError, match="no labelled texts"):
        negativity.train(labels)
