"""A Merkle manifest of a dataset, kept as a log of tree nodes in the order of their completion.

Every source has a tree over its documents in order of ``doc_id``; nodes have up
to 16 children, and the sources' roots are the leaves of one more tree. A
builder takes an aligned block of leaves, completes the nodes above them and
appends each as soon as its last child is there. In that order, a node's place
follows from the sizes of the subtrees before it, so no index is needed: the
siblings that prove a document are read from the log by computed places.

Digests are SHA-256 over the children's digests as lower-case hex text.

Defined cases: null fields enter a leaf as a mark of their own; documents without
``source`` form a source that comes first; rows that agree in ``source`` and
``doc_id`` are ordered by their digests; a tree of one leaf is that leaf; an
empty table gives an empty log and no proofs.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwire.llm.tables import numbered, staged

# Executors get this module's functions by value, so they don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A node has up to 2**BITS children; a builder takes the leaves below one node at level TIER.
BITS, TIER = 4, 3
FAN = 1 << BITS

# The tree over the sources' roots; sources count from 0.
TOP = -1


def leaf_digest(*fields: Column) -> Column:
    """The digest of a record: each field as byte count, colon and value, or ``-`` if null."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def joined(digests: bytes) -> bytes:
    """The digest of a node whose children's digests stand one after another."""
    return sha256(digests.hex().encode()).digest()


def width(level: int, leaves: int) -> int:
    """How many nodes a tree has at a level."""
    return -(-leaves >> BITS * level)


def height(leaves: int) -> int:
    """The level of the root."""
    level = 0
    while width(level, leaves) > 1:
        level += 1
    return level


def position(level: int, index: int, leaves: int) -> int:
    """The place of a node in the log: all nodes that earlier leaves complete, then those on the way up to it."""
    before = min(index + 1 << BITS * level, leaves) - 1
    place = level
    while before:
        place += before
        before >>= BITS
    return place


def builder(base: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that completes the nodes above one block of nodes at level ``base``."""
    def build(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("index")
        tree, leaves, first = (int(block[c].iloc[0]) for c in ("tree", "leaves", "index"))
        row, level = list(block["digest"]), base
        done = [] if base else [(0, first + i, d) for i, d in enumerate(row)]
        while level < base + TIER and width(level, leaves) > 1:
            row = [joined(b"".join(row[i:i + FAN])) for i in range(0, len(row), FAN)]
            level, first = level + 1, first >> BITS
            done += [(level, first + i, d) for i, d in enumerate(row)]
        log = pd.DataFrame(done, columns=["level", "index", "digest"])
        log["position"] = [position(lv, i, leaves) for lv, i in zip(log["level"], log["index"])]
        log["top"] = [width(lv, leaves) == 1 for lv in log["level"]]
        return log.assign(tree=tree, leaves=leaves).sort_values("position")[["tree", "leaves", "position", "level", "index", "top", "digest"]]

    return build


def append_log(leaves: DataFrame) -> DataFrame:
    """All nodes over ``leaves`` (``tree, leaves, index, digest``), in blocks in order of completion.

    A second round of builders takes the blocks' topmost nodes, and so on; two
    rounds serve 16 million leaves, three 68 billion.
    """
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    parts, nodes, level = [], leaves, 0
    while not parts or width(level, most) > 1:
        parts.append(staged(nodes.groupBy("tree", F.shiftright("index", BITS * TIER)).applyInPandas(
            builder(level), "tree long, leaves long, position long, level int, index long, top boolean, digest binary"), "node-log"))
        level += TIER
        nodes = parts[-1].where(F.col("level") == level).select("tree", "leaves", "index", "digest")
    return reduce(DataFrame.union, parts)


def addresses(trees: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function that lists, for each block of leaves, the nodes above the block that its proofs need."""
    def listed(batches):
        """Addresses for one batch of blocks after another."""
        for batch in batches:
            rows = []
            for tree, leaves, block in zip(batch["tree"].tolist(), batch["leaves"].tolist(), batch["block"].tolist()):
                for of, n, level, index in ((tree, leaves, TIER, block), (TOP, trees, 0, tree)):
                    for up in range(level, height(n)):
                        first = index >> BITS << BITS
                        rows += [(tree, block, of, position(up, i, n)) for i in range(first, min(first + FAN, width(up, n)))]
                        index >>= BITS
                    rows.append((tree, block, of, position(height(n), 0, n)))
            yield pd.DataFrame(rows, columns=["tree", "block", "of", "position"]).drop_duplicates()

    return listed


def prover(trees: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function that extracts the proofs of one block of leaves and folds the received records with them."""
    def prove(rows: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        log = dict(zip(zip(nodes["of"].tolist(), nodes["position"].tolist()), nodes["digest"]))
        runs: dict[tuple[int, int, int], bytes] = {}

        def run_of(of: int, level: int, index: int, n: int) -> bytes:
            """The digests of a node and its siblings."""
            key = of, level, index >> BITS
            if key not in runs:
                first = key[2] << BITS
                runs[key] = b"".join(log[of, position(level, i, n)] for i in range(first, min(first + FAN, width(level, n))))
            return runs[key]

        found = []
        for tree, leaves, index, received in zip(*(rows[c].tolist() for c in ("tree", "leaves", "index", "received"))):
            proof, node = [], received
            for of, n, at in ((tree, leaves, index), (TOP, trees, tree)):
                for level in range(height(n)):
                    run, own = run_of(of, level, at, n), 32 * (at & FAN - 1)
                    proof += run[:own], run[own + 32:]
                    node = joined(run[:own] + node + run[own + 32:])
                    at >>= BITS
            found.append((log[tree, position(height(leaves), 0, leaves)].hex(), log[TOP, position(height(trees), 0, trees)].hex(),
                          b"".join(proof).hex(), node.hex()))
        made = pd.DataFrame(found, columns=["subroot", "root", "proof", "folded_root"], index=rows.index)
        return pd.concat([rows[["doc_id"]], rows["digest"].map(bytes.hex).rename("leaf"), made], axis=1)

    return prove


def audited(docs: DataFrame, received: str = "received_text", fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars")) -> DataFrame:
    """Prove every document against the manifest of ``docs``, whose text came back as column ``received``.

    Returns ``doc_id, leaf, subroot, root, proof, folded_root``: ``proof`` holds
    the siblings from the leaf up to the root, and ``folded_root`` is the root
    that the received record leads to with them. It equals ``root`` if and only
    if the record is unchanged.
    """
    own = [F.col(c) for c in fields]
    leaves = staged(docs.select("doc_id", "source", leaf_digest(*own, F.col("text")).alias("digest"),
                                leaf_digest(*own, F.col(received)).alias("received")), "leaves")
    placed = numbered(leaves, "placed-leaves", "source", "doc_id", "digest")
    sources = numbered(placed.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("leaves")), "sources", "source")
    trees = sources.count()
    sources = sources.select(F.col("source").alias("of_source"), "first", "leaves", F.col("place").alias("tree"))
    placed = placed.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "tree", "leaves", (F.col("place") - F.col("first")).alias("index"), "doc_id", "digest", "received")
    log = append_log(placed.select("tree", "leaves", "index", "digest"))
    top = append_log(log.where("top").select(F.lit(TOP).cast("long").alias("tree"), F.lit(trees).cast("long").alias("leaves"),
                                             F.col("tree").alias("index"), "digest"))

    block = F.shiftright("index", BITS * TIER)
    blocks = sources.select("tree", "leaves", F.explode(F.sequence(F.lit(0).cast("long"), F.shiftright(F.col("leaves") - 1, BITS * TIER))).alias("block"))
    asked = blocks.mapInPandas(addresses(trees), "tree long, block long, of long, position long")
    above = log.where(F.col("top") | (F.col("level") >= TIER)).union(top).select(F.col("tree").alias("of"), "position", "digest")
    inside = log.where(F.col("level") < TIER).select(
        "tree", F.expr(f"shiftright(index << {BITS} * level, {BITS * TIER})").alias("block"), F.col("tree").alias("of"), "position", "digest")
    nodes = inside.union(asked.join(above, ["of", "position"]).select("tree", "block", "of", "position", "digest"))
    return placed.groupBy("tree", block.alias("block")).cogroup(nodes.groupBy("tree", "block")).applyInPandas(
        prover(trees), "doc_id long, leaf string, subroot string, root string, proof string, folded_root string")
