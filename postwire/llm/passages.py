"""Passages repeated across documents, found by MinHash banding of paragraphs.

What counts as a paragraph follows from the texts. A stretch of words that other
documents hold too, run by run of ``SEED`` words, is one, also where a few words
in between differ. So are its parts between line breaks and between such
differences, since another document may hold only a part. Stretches of fewer
than ``size`` words are left alone.

The paragraphs are sketched, joined where they agree in a MinHash band, verified
by exact Jaccard similarity of their five-word shingles and clustered by
connected components. One copy of each cluster stays, the first by document and
place; the others are to be removed.

To spare texts without repeats, only runs around a few picked ones are compared
closely; they are picked so that any two equal stretches of ``size`` words share one.

Defined cases: null texts and texts shorter than a passage have none; repeats
within one document alone don't count; rows with the same ``doc_id`` are one
document; an empty table gives an empty result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwire.llm.near_duplicates import linked
from postwire.llm.tables import numbered, staged
from postwire.llm.words import WordHasher, mixed, runs, shingles
from postwire.operators.common import broadcast_if_small

# Executors get this module's functions by value, so they don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words of a passage at least, words of a compared run, and differing words that a passage may go on past.
SIZE, SEED, BRIDGE = 25, 8, 3

# Runs and characters handed to Spark at once.
CHUNK, TEXT = 500_000, 8_000_000


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(values: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the smallest value of at least one run of ``width``."""
    width = min(width, len(values))
    if not width:
        return np.zeros(0, np.int64)
    low = sliding(values, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(sliding(np.concatenate([edge, low, edge]), width, np.maximum) == values)


def seeds(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, places and hashes of picked runs, at least one of them in every stretch of ``size`` words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Pick the runs of one batch of texts after another."""
        hashed = WordHasher()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = hashed(text)
                if len(words) >= size:
                    grams = shingles(words, SEED)
                    at = anchors(grams, size - SEED + 1)
                    rows.append((doc_id, at, grams[at].view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "place", "run"])

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, place array<int>, run array<long>")


def runs_around(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``doc_id``, places, lengths and hashes of the runs that may be shared around the ``wanted`` ones (``doc_id, places``).

    From one wanted run to the next picked one that is wanted too, the whole
    stretch is one run; elsewhere, each run of ``SEED`` words nearby counts.
    """
    reach = np.arange(-size - SEED, size + SEED + 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Hash the runs of one batch of texts after another."""
        hashed, columns = WordHasher(), ["doc_id", "place", "length", "run"]
        for batch in batches:
            rows, held = [], 0
            for doc_id, places, text in zip(batch["doc_id"], batch["places"], batch["text"]):
                words = hashed(text)
                grams, places = shingles(words, SEED), np.unique(places).astype(np.int64)
                picked = anchors(grams, size - SEED + 1)
                both = np.isin(picked, places)
                starts, lasts = picked[:-1][both[:-1] & both[1:]], picked[1:][both[:-1] & both[1:]]
                sums = np.zeros(len(words) + 1, np.uint64)
                np.cumsum(words * hashed.up[:len(words)], out=sums[1:])
                lengths = lasts + SEED - starts
                linked_runs = mixed((sums[lasts + SEED] - sums[starts]) * hashed.down[starts] + lengths.astype(np.uint64))
                near = np.zeros(len(grams) + 1, np.int64)
                around = (places[:, None] + reach).ravel()
                near[around[(around >= 0) & (around < len(grams))]] = 1
                inside = np.zeros(len(grams) + 1, np.int64)
                np.add.at(inside, starts, 1)
                np.add.at(inside, lasts + 1, -1)
                at = np.flatnonzero(near & (np.cumsum(inside) == 0))
                rows.append((doc_id, np.r_[starts, at], np.r_[lengths, np.full(len(at), SEED)], np.r_[linked_runs, grams[at]].view(np.int64)))
                held += len(rows[-1][1])
                if held >= CHUNK:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)

    return docs.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", "places", "text").mapInPandas(
        run, "doc_id long, place array<int>, length array<int>, run array<long>")


def shared(each: DataFrame) -> DataFrame:
    """The runs that several documents hold."""
    return each.groupBy("run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low != high").select("run")


def stretches(starts: np.ndarray, ends: np.ndarray, breaks: np.ndarray, size: int) -> set[tuple[int, int]]:
    """Starts and ends of the stretches that shared runs cover, and of their parts, from ``size`` words on.

    The runs are in order of their starts; ``breaks`` are the words after a line break.
    """
    if not len(starts):
        return set()
    reached = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > reached[:-1])
    firsts, lasts = starts[np.r_[0, gaps + 1]], reached[np.r_[gaps, -1]]
    apart = np.flatnonzero(firsts[1:] - lasts[:-1] > BRIDGE)
    # Side by side without a common run, two stretches may stem from different documents.
    parted = starts[1:][reached[:-1] - starts[1:] < SEED - 1]
    cuts = np.unique(np.concatenate([breaks, firsts, lasts, parted]))
    found = set()
    for first, end in zip(firsts[np.r_[0, apart + 1]].tolist(), lasts[np.r_[apart, -1]].tolist()):
        inner = [first, *cuts[np.searchsorted(cuts, first, "right"):np.searchsorted(cuts, end)].tolist(), end]
        found.update((a, b) for a, b in [(first, end), *zip(inner, inner[1:])] if b - a >= size)
    return found


def paragraphs(docs: DataFrame, places: DataFrame, size: int) -> DataFrame:
    """``doc_id, first_word, n_words, text`` of the paragraphs that the shared runs (``doc_id, places, runs``) cover."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Cut one batch of texts after another."""
        kinds, columns = WordHasher().kinds, ["doc_id", "first_word", "n_words", "text"]
        for batch in batches:
            rows, held = [], 0
            for doc_id, places, wider, text in zip(batch["doc_id"], batch["places"], batch["runs"], batch["text"]):
                data = np.frombuffer((text or "").encode(), np.uint8)
                starts, ends = runs(kinds[data])
                places = np.array([*((p, p + SEED) for p in places), *((r["place"], r["place"] + r["length"]) for r in wider if r["place"] is not None)])
                places = places[places[:, 1] <= len(starts)]
                places = places[np.argsort(places[:, 0], kind="stable")]
                breaks = np.unique(np.searchsorted(starts, np.flatnonzero(data == 10)))
                for first, end in stretches(places[:, 0], places[:, 1], breaks, size):
                    rows.append((doc_id, first, end - first, data[starts[first]:ends[end - 1]].tobytes().decode()))
                    held += len(rows[-1][3])
                if held >= TEXT:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)

    return docs.select("doc_id", "text").join(places, "doc_id").select("doc_id", "places", "runs", "text").mapInPandas(
        run, "doc_id long, first_word int, n_words int, text string")


def repeated_passages(docs: DataFrame, size: int = SIZE, percent: int = 80) -> DataFrame:
    """``doc_id, first_word, n_words, removed, copy_of``: passages that other documents hold too.

    ``removed`` is false where the passage is the copy that stays; ``copy_of``
    is the document with that copy.
    """
    picked = staged(seeds(docs, size), "seeds").select("doc_id", F.explode(F.arrays_zip("place", "run")).alias("s")).select("doc_id", "s.*")
    wanted = staged(picked.join(broadcast_if_small(staged(shared(picked), "shared-seeds")), "run").groupBy("doc_id").agg(
        F.collect_list("place").alias("places")), "seed-places")
    each = staged(runs_around(docs, wanted, size), "runs").select("doc_id", F.explode(F.arrays_zip("place", "length", "run")).alias("r")).select("doc_id", "r.*")
    wider = each.join(shared(each), "run").groupBy("doc_id").agg(F.collect_list(F.struct("place", "length")).alias("runs"))
    places = staged(wanted.join(wider, "doc_id", "left").select("doc_id", "places", F.coalesce("runs", F.array().cast("array<struct<place:int,length:int>>")).alias("runs")), "shared-places")

    cut = numbered(staged(paragraphs(docs, places, size), "paragraphs"), "numbered-paragraphs", "doc_id", "first_word", "n_words")
    cut = cut.withColumnRenamed("doc_id", "of")
    clusters = linked(cut.select(F.col("place").alias("doc_id"), "text"), percent=percent).select(F.col("doc_id").alias("place"), "component_id")
    held = staged(cut.select("of", "first_word", "n_words", "place").join(clusters, "place"), "clusters")
    held = held.withColumn("end", F.col("first_word") + F.col("n_words"))
    several = held.groupBy("component_id").agg(
        F.min("of").alias("copy_of"), F.max("of").alias("last"), F.min(F.struct("place", "first_word", "end")).alias("stays")).where("copy_of != last")
    # A paragraph and its parts may be in one cluster; those that overlap the copy that stays are that copy.
    same = (F.col("of") == F.col("copy_of")) & (F.col("first_word") < F.col("stays")["end"]) & (F.col("end") > F.col("stays")["first_word"])
    found = held.join(several.drop("last"), "component_id").select(
        F.col("of").alias("doc_id"), "first_word", "end", (~same).alias("removed"), "copy_of")
    along = Window.partitionBy("doc_id", "removed").orderBy("first_word", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int")
    return found.withColumn("apart", apart).withColumn("part", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "doc_id", "removed", "part").agg(
        F.min("first_word").alias("first_word"), (F.max("end") - F.min("first_word")).alias("n_words"),
        F.min("copy_of").alias("copy_of")).select("doc_id", "first_word", "n_words", "removed", "copy_of")
