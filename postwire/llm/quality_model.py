"""A quality classifier on random-indexing word vectors.

Every token has a fixed, sparse random index vector. A token's word vector is
the sum of its neighbours' index vectors over the whole corpus, so tokens used
alike have vectors alike. A document is the mean and spread of its tokens'
vectors; a small two-layer network turns that into a probability, whose
temperature is calibrated on labelled rows kept out of training.

The corpus pass covers all documents. The network learns from at most
``max_labels`` labelled rows, chosen by a hash of their id.

Defined cases: null and empty texts are all-zero vectors and get a score too;
without usable labels every score is 0.5; repeated rows are scored alike;
labels without a document, or null, are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwire.llm.words import LETTERS, SPACED, WordHasher, mixed

# Executors get this module's functions by value, so they don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKENS, WIDTH, REACH = 8192, 32, 2
MAX_LABELS = 20_000


def token_hasher() -> WordHasher:
    """Tokens are runs of letters and digits, and runs of other visible characters."""
    return WordHasher(SPACED.astype(int) + LETTERS)


def token_ids(hasher: WordHasher, text: str | None) -> np.ndarray:
    return (hasher(text) % np.uint64(TOKENS)).astype(np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each token, the two places of its index vector that aren't 0, and their signs."""
    drawn = mixed(np.arange(1, 2 * TOKENS + 1, dtype=np.uint64)).reshape(TOKENS, 2)
    return (drawn % np.uint64(WIDTH)).astype(np.int64), np.where(drawn >> np.uint64(63), 1.0, -1.0)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit word vectors, one row per token bucket, from the contexts in all documents.

    Each task sums up its own texts; Spark adds the sums. The table has a fixed
    size whatever the corpus, so it may come to the driver.
    """
    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sum the neighbours' index vectors over a partition."""
        hasher, (places, signs) = token_hasher(), index_vectors()
        total = np.zeros(TOKENS * WIDTH)
        for batch in batches:
            for text in batch["text"]:
                ids = token_ids(hasher, text)
                for apart in range(1, REACH + 1):
                    for word, near in ((ids[:-apart], ids[apart:]), (ids[apart:], ids[:-apart])):
                        np.add.at(total, (word[:, None] * WIDTH + places[near]).ravel(), signs[near].ravel())
        table = total.reshape(TOKENS, WIDTH)
        used = np.flatnonzero(table.any(axis=1))
        yield pd.DataFrame(table[used], columns=names).assign(token=used)

    names = [f"v{i}" for i in range(WIDTH)]
    sums = docs.select("text").mapInPandas(contexts, ", ".join(f"{n} double" for n in names) + ", token long")
    rows = sums.groupBy("token").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    vectors = np.zeros((TOKENS, WIDTH), np.float32)
    vectors[rows["token"].to_numpy(int)] = rows[names].to_numpy()
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(hasher: WordHasher, vectors: np.ndarray, text: str | None) -> np.ndarray:
    """Mean and standard deviation of the text's word vectors."""
    ids = token_ids(hasher, text)
    if not len(ids):
        return np.zeros(2 * WIDTH, np.float32)
    counts = np.bincount(ids, minlength=TOKENS)
    used = np.flatnonzero(counts)
    rows, weights = vectors[used], counts[used] / len(ids)
    mean = weights @ rows
    return np.concatenate([mean, np.sqrt(np.maximum(weights @ rows**2 - mean**2, 0))]).astype(np.float32)


class Network(NamedTuple):
    """Input scaling, two layers and a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        x = np.tanh(with_bias((x - self.centre) / self.scale) @ self.inner)
        return with_bias(x) @ self.outer

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def with_bias(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def trained(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit by Adam on four fifths of the rows; the rest set the temperature."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    held, used = order[:len(x) // 5], order[len(x) // 5:]
    centre, scale = x[used].mean(0), x[used].std(0) + 1e-6
    weights = [rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1] + 1, hidden)), np.zeros(hidden + 1)]
    first, second, step = [0 * w for w in weights], [0 * w for w in weights], 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(used), max(1, len(used) // 256)):
            inputs = with_bias((x[batch] - centre) / scale)
            inside = np.tanh(inputs @ weights[0])
            error = (1 / (1 + np.exp(-np.clip(with_bias(inside) @ weights[1], -30, 30))) - y[batch]) / len(batch)
            back = np.outer(error, weights[1][:-1]) * (1 - inside**2)
            step += 1
            for i, slope in enumerate((inputs.T @ back, with_bias(inside).T @ error)):
                slope = slope + 1e-4 * weights[i]
                first[i], second[i] = 0.9 * first[i] + 0.1 * slope, 0.999 * second[i] + 0.001 * slope**2
                weights[i] = weights[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    network = Network(centre, scale, *weights)
    if not len(held):
        return network
    losses = {t: -np.log(np.where(y[held] == 1, p := network._replace(temperature=t).probabilities(x[held]), 1 - p) + 1e-12).mean()
              for t in np.geomspace(0.25, 8, 41)}
    return network._replace(temperature=float(min(losses, key=losses.get)))


def scored(docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """``doc_id`` and ``score``, the probability that ``labels`` (``doc_id, label``) would say 1."""
    vectors = word_vectors(docs)
    chosen = (labels.where("label in (0, 1)").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))

    def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Pool the labelled texts."""
        hasher = token_hasher()
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": [pooled(hasher, vectors, t) for t in batch["text"]]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
            .mapInPandas(pool, "label int, x array<float>").toPandas())
    network = trained(np.array(rows["x"].tolist()), rows["label"].to_numpy(float)) if len(rows) else None

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Score one batch of texts after another."""
        hasher = token_hasher()
        for batch in batches:
            values = np.array([pooled(hasher, vectors, t) for t in batch["text"]]).reshape(len(batch), 2 * WIDTH)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": network.probabilities(values) if network else 0.5})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
