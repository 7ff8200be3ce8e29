"""Near duplicates by fast similarity sketching, banding and exact verification.

A document is the set of its word shingles. A sketch has one coordinate per
bin: rounds of hashing throw every shingle into a bin and keep the smallest
value; from round ``bins`` on, each round fills one bin for certain. So every
coordinate is filled, and two sketches agree in a coordinate with a
probability equal to the sets' similarity, closely concentrated.

Equal sets are collapsed first. Then sketches that agree in a whole band meet.
Every set is compared with its band's hub, the member that meets most others.
Where members of a band are still in different components, all remaining pairs
that could be similar are compared too, so no link is lost to the shortcut.
A pair is ruled out unread only where its similarity can't be reached: a set's
shared core, the shingles it has in common with any other, bounds every
intersection. All links are confirmed on full sets.

Defined cases: null, empty and blank texts have no shingles and are linked with
nothing; a text of fewer words than a shingle is one shingle; rows with the
same ``doc_id`` count as linked; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwire.llm.components import connected_components
from postwire.llm.tables import staged
from postwire.llm.words import WordHasher, mixed, shingles
from postwire.operators.common import broadcast_if_small

# Executors get this module's functions by value, so they don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# 26 bands of 4 coordinates miss a pair of similarity 0.8 once in a million.
BANDS, ROWS = 26, 4


def sketch(values: np.ndarray, bins: int) -> np.ndarray:
    """One coordinate per bin for a set of 64-bit values, each filled within ``2 * bins`` rounds."""
    out = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    step = min(2 * bins, -(-6 * bins // len(values)))  # so many rounds at once fill most sketches
    for first in range(0, 2 * bins, step):
        rounds = np.arange(first, min(first + step, 2 * bins), dtype=np.uint64)[:, None]
        thrown = mixed(values ^ mixed(rounds + np.uint64(1)))
        where = np.where(rounds < bins, thrown % np.uint64(bins), rounds % np.uint64(bins))
        np.minimum.at(out, where.ravel().astype(np.int64), ((rounds << np.uint64(32)) | (thrown >> np.uint64(32))).ravel())
        if out.max() >> np.uint64(32) < np.uint64(2 * bins):
            break
    return out


def band_keys(coordinates: np.ndarray, rows: int) -> np.ndarray:
    """A key for each band of ``rows`` coordinates, different from band to band."""
    key = np.arange(len(coordinates) // rows, dtype=np.uint64)
    for column in coordinates.reshape(-1, rows).T:
        key = mixed(key * np.uint64(3) + column)
    return key.view(np.int64)


def sketched(docs: DataFrame, size: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id, n`` (set size), ``digest`` of the set and its band keys; null for an empty set."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sketch one batch of texts after another."""
        hashed = WordHasher()
        for batch in batches:
            sets = [np.unique(shingles(hashed(t), size)) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n": [len(s) for s in sets],
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "keys": [band_keys(sketch(s, bands * rows), rows) if len(s) else None for s in sets]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n long, digest binary, keys array<long>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``node`` (the ``doc_id``) and its whole set of shingles."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Hash one batch of texts after another."""
        hashed = WordHasher()
        for batch in batches:
            yield pd.DataFrame({"node": batch["doc_id"], "set": [np.unique(shingles(hashed(t), size)).view(np.int64) for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(run, "node long, set array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are at least ``percent`` similar."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("left")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("set").alias("right")), "b")
    common = F.size(F.array_intersect("left", "right"))
    return both.where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b")


def linked(docs: DataFrame, size: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest ``doc_id`` reachable over links of similar documents."""
    own = staged(sketched(docs, size, bands, rows), "sketches")
    classes = staged(own.where("n > 0").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("n").alias("n"), F.first("keys").alias("keys")), "classes")
    banded = classes.select("node", "n", F.explode("keys").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    met = staged(banded.join(shared, "key"), "bands")

    central = met.groupBy("node").agg(F.sum("members").alias("meets"))
    hubs = met.join(central, "node").groupBy("key").agg(F.max(F.struct("meets", -F.col("node"), "n")).alias("hub"))
    hub = F.col("hub")
    pairs = staged(met.join(hubs, "key").select(F.col("node").alias("a"), (-hub["col2"]).alias("b"), "n", hub["n"].alias("m"))
                   .where((F.col("a") != F.col("b")) & (100 * F.least("n", "m") >= percent * F.greatest("n", "m")))
                   .select("a", "b").distinct(), "hub-pairs")
    nodes = met.select(F.col("node").alias("doc_id")).distinct()
    sets = staged(shingle_sets(docs.join(broadcast_if_small(nodes), "doc_id", "left_semi"), size), "shingle-sets")
    links = staged(confirmed(pairs, sets, percent), "hub-links")
    roots = connected_components(links)

    placed = met.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    unsettled = staged(placed.join(split, "key", "left_semi"), "unsettled")
    grams = sets.join(unsettled.select("node").distinct(), "node", "left_semi").select("node", F.explode("set").alias("gram"))
    common = grams.groupBy("gram").agg(F.count("*").alias("holders")).where("holders > 1")
    cores = grams.join(common, "gram", "left_semi").groupBy("node").agg(F.count("*").alias("core"))
    # An intersection is at most the smaller core, so similarity p needs (100 + p) * core >= p * (n + m).
    able = staged(unsettled.join(cores, "node").where(100 * F.col("core") >= percent * F.col("n")), "able")
    split = able.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    full = able.join(split, "key", "left_semi").join(classes.select("node", "keys"), "node").join(sets, "node")
    left, right = full.alias("l"), full.alias("r")
    inside = F.size(F.array_intersect("l.set", "r.set"))
    # Pairs are confirmed inside the join, each in the first band that both share, and only links leave it.
    more = staged(left.join(right, (
        (F.col("l.key") == F.col("r.key")) & (F.col("l.root") < F.col("r.root"))
        & ((100 + percent) * F.least("l.core", "r.core") >= percent * (F.col("l.n") + F.col("r.n")))
        & (F.col("l.key") == F.array_min(F.array_intersect("l.keys", "r.keys")))
        & ((100 + percent) * inside >= percent * (F.col("l.n") + F.col("r.n"))))
    ).select(F.col("l.node").alias("a"), F.col("r.node").alias("b")), "other-links")
    roots = connected_components(links.union(more)) if more.take(1) else roots

    component = classes.select("digest", "node").join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("component_id"))
    return own.join(component, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest ``doc_id``."""
    extra = linked(docs, size, percent).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(broadcast_if_small(staged(extra, "extra-copies")), "doc_id", "left_anti").select(docs.columns)
