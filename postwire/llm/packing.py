"""Packing documents into fixed token windows: concatenate everything, then cut.

Documents are tokenised once and staged with their place inside their
partition. One row per partition, its token total, is then summed up in order;
that gives each partition, and so each document, its place in one endless
sequence. Windows are cut at fixed places; a document that crosses a cut has a
piece on either side, and each piece records where it came from.

Defined cases: a null or empty text is a document of the end token alone;
repeated rows are packed each time; an empty table gives no pieces. Only the
last window can be short.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwire.llm.tables import staged

# Executors get this module's functions by value, so they don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 4096
END_ID = 2
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit integers.

    The vocabulary drops white space and never joins across it, so a text's
    ids are those of its words in turn, and repeated words are looked up.
    """

    @classmethod
    def shared(cls, path: str) -> WordIds:
        """The words this Python process has met: it serves many tasks, and the library's module outlives them."""
        import tokenizers

        known = vars(tokenizers).setdefault("_words_met", {})
        if path not in known:
            known[path] = cls(path)
        return known[path]

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if word[-1:] in (".", ",") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]  # letters and a mark after them are never one token
        elif word.isascii() and word.isalpha():  # one run of letters: lower-cased, it goes straight to the merges
            ids = self[word.lower()] if not word.islower() else np.array([t.id for t in self.merges.tokenize(word)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= CACHED_LENGTH:  # texts without spaces are one word each
            self[word] = ids
        return ids


def tokenised(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id, part, start, n_tokens, ids``: ids as bytes, four each; ``start`` counts within the partition ``part``."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Tokenise a partition, keeping a running total."""
        words, part, total = WordIds.shared(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [b"".join(map(words.__getitem__, (t or "").replace("\n", " ").split(" "))) + end for t in batch["text"]]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            ends = total + np.cumsum(sizes)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "part": part, "start": ends - sizes, "n_tokens": sizes, "ids": ids})
            total = int(ends[-1]) if len(ends) else total

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, part int, start long, n_tokens long, ids binary")


def packed(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents by window: ``doc_id, sequence_id, offset, start, length, n_tokens, ids``."""
    tokens = staged(tokenised(docs, tokenizer, end_id), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row per partition that was read
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    first = F.col("base") + F.col("start")
    last = first + F.col("n_tokens")
    cut = F.col("sequence_id") * window
    begin = F.greatest(cut, F.col("first"))
    length = F.least(cut + window, F.col("last")) - begin
    return (
        tokens.join(F.broadcast(bases), "part").select("doc_id", "n_tokens", "ids", first.alias("first"), last.alias("last"))
        .select("*", F.explode(F.sequence(F.floor(F.col("first") / window), F.floor((F.col("last") - 1) / window))).alias("sequence_id"))
        .select("doc_id", "sequence_id", (begin - cut).alias("offset"), (begin - F.col("first")).alias("start"),
                length.alias("length"), "n_tokens",
                F.substring("ids", ((begin - F.col("first")) * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"))
    )
