"""Documents that hold benchmark questions, also with other numbers and names.

Texts are turned into templates: numbers, names and units become typed
placeholders. Windows of template words are hashed and joined with those of the
benchmark. A document holds a question if it has enough of its windows, and if
the placeholders are filled consistently: equal values in the question stand
for equal values in the document, and different ones for different ones. Every
capitalised word counts as a name, also where it opens a sentence. Texts in
capitals show no names, so they are compared word for word as well.

Defined cases: null and empty texts hold nothing; benchmark items shorter than
a window are looked for word for word, and those of fewer than ``SHORTEST``
words, which any text may hold, not at all; repeated documents and items are
reported each under its id; an empty table on either side gives an empty result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwire.llm.tables import staged
from postwire.llm.words import LETTERS, WordHasher, runs, shingles
from postwire.operators.common import broadcast_if_small

# Executors get this module's functions by value, so they don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW, SHORTEST = 6, 3
NUMBER, NAME, UNIT = 1, 2, 3
# Texts whose windows are handed to Spark at once.
CHUNK = 500
# Units that may follow a number.
UNITS = ("mm cm m km in inch inches ft feet yd yards mi mile miles mg g kg t lb lbs oz ml l liter liters litre litres gal "
         "s sec seconds min minute minutes h hour hours day days week weeks month months year years "
         "percent usd eur dollar dollars euro euros cent cents mph kmh w kw kwh v a hz j kj cal kcal").split()


class Templates:
    """Turns texts into template words."""

    def __init__(self):
        self.hasher = WordHasher(LETTERS)
        self.units = np.sort([self.hasher(u)[0] for u in UNITS])

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
        """The template words, the words' own hashes, and how many words begin with two capitals."""
        data = np.frombuffer((text or "").encode(), np.uint8)
        digit = (data >= 48) & (data <= 57)
        inside = self.hasher.kinds[data].astype(bool)
        inside[1:-1] |= digit[:-2] & digit[2:] & ((data[1:-1] == 44) | (data[1:-1] == 46))  # as in 1,000.5
        starts, ends = runs(inside)
        accented = np.flatnonzero(data[:-1] == 0xC3) + 1
        accented = accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E)]
        lower = data.copy()
        lower[accented] += 32  # the capitals from À to Þ
        words = self.hasher.hashes(lower, starts, ends)
        if not len(words):
            return words, words, 0
        first, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
        loud = int(np.count_nonzero((first >= 65) & (first <= 90) & (second >= 65) & (second <= 90)))
        slots = np.where((first >= 65) & (first <= 90) | (first == 0xC3) & (second >= 0x80) & (second <= 0x9E), NAME, 0)
        numbers = np.flatnonzero(digit[starts])
        slots[numbers] = NUMBER
        after = numbers[numbers < len(words) - 1] + 1
        after = after[slots[after] != NUMBER]
        slots[after[np.isin(words[after], self.units)]] = UNIT
        return np.where(slots > 0, slots.astype(np.uint64), words), words, loud


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``item_id, length, place, window``: hashes of all windows, as templates and word for word; of a short question, of all its words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Hash one batch of questions after another."""
        template = Templates()
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"]):
                asked, own, _ = template(text)
                if len(own) >= SHORTEST:
                    rows += [(item, min(size, len(own)), shingles(w, size).view(np.int64)) for w in ([asked, own] if len(own) >= size else [own])]
            yield pd.DataFrame(rows, columns=["item_id", "length", "windows"])

    hashed = benchmark.select("item_id", "text").mapInPandas(run, "item_id long, length int, windows array<long>")
    return hashed.select("item_id", "length", F.posexplode("windows").alias("place", "window"))


def document_windows(docs: DataFrame, size: int, short: list[int]) -> DataFrame:
    """``doc_id, place, window``: hashes of all template windows, and of all runs of as many words as ``short`` questions have."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Hash one batch of texts after another."""
        template = Templates()
        for batch in batches:
            for first in range(0, len(batch), CHUNK):
                rows = []
                for doc_id, text in zip(batch["doc_id"].iloc[first:first + CHUNK], batch["text"].iloc[first:first + CHUNK]):
                    asked, own, loud = template(text)
                    wanted = [(asked, size), *([(own, size)] if loud >= size else []), *((own, n) for n in short)]
                    rows += [(doc_id, shingles(w, n).view(np.int64)) for w, n in wanted if len(w) >= n]
                yield pd.DataFrame(rows, columns=["doc_id", "windows"])

    hashed = docs.select("doc_id", "text").mapInPandas(run, "doc_id long, windows array<long>")
    return hashed.select("doc_id", F.posexplode("windows").alias("place", "window"))


def consistent(template: Templates, document: str, question: str, hits: np.ndarray, size: int, least: float) -> bool:
    """Whether the document holds the question at some place with placeholders that map one to one.

    ``hits`` are the places of equal windows in the document and the question.
    Each place that gathers more of them than its surroundings is tried by
    itself, with neighbouring alignments where words were added or left out.
    """
    _, values, _ = template(document)
    asked, own, _ = template(question)
    size, slots = min(size, len(asked)), asked <= UNIT
    needed, reach = least * (len(asked) - size + 1), len(asked) // 2
    shifts, votes = np.unique(hits[:, 0] - hits[:, 1], return_counts=True)

    def held(centre: int, within: int) -> tuple[int, bool]:
        """How many of the question's windows are found around one alignment, and whether they agree."""
        there, back, found = {}, {}, set()
        near = [(abs(s - centre), -v, s) for s, v in zip(shifts.tolist(), votes.tolist()) if abs(s - centre) <= within]
        for _, _, shift in sorted(near, key=lambda n: (n[0] > 0, n[1], n[0])):
            for at in hits[hits[:, 0] - hits[:, 1] == shift, 1].tolist():
                words = range(at, at + size)
                if all(there.get(w, w + shift) == w + shift and back.get(w + shift, w) == w for w in words):
                    there.update((w, w + shift) for w in words)
                    back.update((w + shift, w) for w in words)
                    found.add(at)
        pairs = {(int(own[w]), int(values[d])) for w, d in there.items() if slots[w]}
        return len(found), len(pairs) == len({x for x, _ in pairs}) == len({y for _, y in pairs})

    peaks = [s for s, v in zip(shifts.tolist(), votes.tolist()) if v == votes[np.abs(shifts - s) <= reach].max()]
    places = [held(s, reach) for s in peaks]
    if not any(n >= needed for n, _ in places):  # its parts are far from each other
        return held(int(shifts[votes.argmax()]), int(np.ptp(shifts)))[1]
    return any(fits for n, fits in places if n >= needed)


def leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, least: float = 0.5) -> DataFrame:
    """``doc_id, item_id, share``: questions a document holds, with the share of their windows found."""
    asked = staged(benchmark_windows(benchmark, size), "benchmark-windows")
    total = asked.groupBy("item_id").agg(F.countDistinct("place").alias("windows"))
    short = [r["length"] for r in asked.select("length").where(F.col("length") < size).distinct().collect()]
    hits = document_windows(docs, size, short).join(
        broadcast_if_small(asked.select("item_id", "window", F.col("place").alias("asked_at")).distinct()), "window")
    held = hits.groupBy("doc_id", "item_id").agg(F.collect_set(F.struct("place", "asked_at")).alias("hits"))
    share = F.size(F.array_distinct("hits.asked_at")) / F.col("windows")
    candidates = staged(held.join(total, "item_id").where(share >= least).select(
        "doc_id", "item_id", "hits", share.alias("share")), "leak-candidates")

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Keep the candidates whose placeholders are filled consistently."""
        template = Templates()
        for batch in batches:
            fits = [consistent(template, d or "", q or "", np.array([(h["place"], h["asked_at"]) for h in found]), size, least)
                    for d, q, found in zip(batch["text"], batch["question"], batch["hits"])]
            yield batch.loc[np.array(fits, bool), ["doc_id", "item_id", "share"]]

    texts = docs.select("doc_id", "text").join(broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    return texts.join(candidates, "doc_id").join(benchmark.select("item_id", F.col("text").alias("question")), "item_id").select(
        "doc_id", "item_id", "share", "hits", "text", "question").mapInPandas(check, "doc_id long, item_id long, share double").distinct()


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark question."""
    held = staged(leaks(docs, benchmark).select("doc_id").distinct(), "leaked")
    return docs.join(broadcast_if_small(held), "doc_id", "left_anti").select(docs.columns)
