"""Exact nearest-rank percentiles without gathering a group's values in one task.

The p-th nearest-rank percentile of a group is the smallest value v with at
least p percent of the group's values <= v, i.e. the value at rank
``ceil(count * p / 100)`` in sorted order.

Spark's exact ``percentile`` keeps a group's values in one aggregation buffer,
and a window over a group sorts the whole group in one task; both fail when
one group holds a third of a large table. Here the work is split in two
distributed passes:

1. Per group, the row count and a Greenwald-Khanna sketch
   (``percentile_approx``) that brackets each target rank between two values
   ``lo <= hi`` with a small rank error.
2. Every value is tagged per percent as *below* the bracket (these collapse
   into one count per group and percent by map-side partial aggregation) or
   *inside* it (kept as value counts). Only the thin slice inside a bracket is
   sorted by a window, starting from the count below it.

If a bracket misses its rank, which the sketch's error bound rules out, the
group falls back to a full exact pass over its distinct values, so the
result is always exact. The per-group sketch is checkpointed and broadcast
(its row count checked first), so no join gathers one group's values into one
task. The operator runs its passes when called and returns the per-group
result read back from a checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwire.operators.common import broadcast_if_small
from postwire.session import work_root

# Sketch accuracy for the brackets: rank error about count / ACCURACY.
ACCURACY = 10_000


def _target(count: Column, p: int | Column) -> Column:
    """Rank ``max(1, ceil(count * p / 100))`` in exact integer arithmetic."""
    return F.greatest(F.lit(1), F.floor((count * p + 99) / 100)).cast("bigint")


def _full_pass(present: DataFrame, groups: Sequence[str], percents: Sequence[int]) -> DataFrame:
    """Exact percentiles by a running count over each group's distinct values (fallback path)."""
    counted = present.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy(*groups).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    running = counted.select(*groups, "_v", F.sum("_n").over(ordered).alias("_cum"),
                             F.sum("_n").over(Window.partitionBy(*groups)).alias("_total"))
    picks = [F.min(F.when(F.col("_cum") >= _target(F.col("_total"), p), F.col("_v"))).alias(f"p{p}")
             for p in percents]
    return running.groupBy(*groups).agg(*picks)


def _join_groups(left: DataFrame, right: DataFrame, groups: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the group columns with null-safe equality, keeping one copy of each group column.

    ``groupBy`` treats a null key as a group of its own, so the joins that bring
    per-group results back to the rows must match null keys too.
    """
    renamed = right.select(*[F.col(g).alias(f"_g_{g}") for g in groups],
                           *[c for c in right.columns if c not in groups])
    cond = [left[g].eqNullSafe(renamed[f"_g_{g}"]) for g in groups]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_g_{g}" for g in groups])


def nearest_rank(values: DataFrame, groups: Sequence[str], value: str, percents: Sequence[int],
                 accuracy: int = ACCURACY) -> DataFrame:
    """Per group with values: ``count`` and one column ``p<N>`` per percent, each a value of the group."""
    groups = list(groups)
    work_root(values.sparkSession)
    # Both passes read the narrow values back, so what computed them (decoding, de-duplication) runs once.
    present = values.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("_v")).checkpoint()
    margin = 2.0 / accuracy
    fractions = []
    for p in percents:
        fractions += [max(0.0, p / 100 - margin), min(1.0, p / 100 + margin)]
    sketch = present.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("count"), F.percentile_approx("_v", fractions, accuracy).alias("_q")
    )
    # One row per group: materialised once, then broadcast when its row count allows, so a
    # group holding much of the data is never gathered into one join task.
    sketch = broadcast_if_small(sketch.checkpoint())
    tagged = _join_groups(present, sketch, groups).select(
        *groups, "count",
        F.explode(F.array(*[
            F.struct(
                F.lit(p).alias("p"),
                (F.col("_v") < F.col("_q")[2 * i]).alias("below"),
                F.when(F.col("_v") >= F.col("_q")[2 * i], F.col("_v")).alias("v"),
                ((F.col("_v") >= F.col("_q")[2 * i]) & (F.col("_v") <= F.col("_q")[2 * i + 1])).alias("keep"),
            )
            for i, p in enumerate(percents)
        ])).alias("_t"),
    ).where(F.col("_t.below") | F.col("_t.keep"))
    slices = tagged.groupBy(*groups, "count", F.col("_t.p").alias("p"), F.col("_t.v").alias("v")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    # The "below" row has v null and sorts first, so the running count starts from it.
    ordered = Window.partitionBy(*groups, "p").orderBy(F.col("v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0)
    running = slices.select(*groups, "count", "p", "v", F.sum("_n").over(ordered).alias("_cum"),
                            F.sum(F.when(F.col("v").isNull(), F.col("_n"))).over(
                                Window.partitionBy(*groups, "p")).alias("_below"))
    target = _target(F.col("count"), F.col("p"))
    found = running.groupBy(*groups, "count", "p").agg(
        F.min(F.when(F.col("v").isNotNull() & (F.col("_cum") >= target), F.col("v"))).alias("value"),
        F.max(F.coalesce("_below", F.lit(0)) < target).alias("_starts_below"),
    )
    found = found.withColumn("_hit", F.col("value").isNotNull() & F.col("_starts_below"))
    per_group = found.groupBy(*groups, "count").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(f"p{p}") for p in percents],
        F.min(F.col("_hit").cast("int")).alias("_all_hit"),
    )
    # One row per group: materialise it once in the shared folder, so the check for
    # missed brackets and the answer do not each recompute both passes.
    per_group = per_group.checkpoint()
    exact = per_group.where(F.col("_all_hit") == 1).select(*groups, "count", *[f"p{p}" for p in percents])
    missed = per_group.where(F.col("_all_hit") != 1).select(*groups, "count")
    if missed.isEmpty():
        return exact
    rows = _join_groups(present, broadcast_if_small(missed.select(*groups)), groups, "left_semi")
    rescued = _join_groups(missed, _full_pass(rows, groups, percents), groups)
    return exact.unionByName(rescued)
