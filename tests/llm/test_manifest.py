"""The manifest's proofs against trees that plain Python builds level by level."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from postwire.llm.manifest import FAN, audited, height, position, width


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def folded(row: list[str], proofs: dict[int, list[str]]) -> str:
    """The root over ``row``; adds to each leaf's proof the siblings on its way up."""
    below = [[i] for i in range(len(row))]
    while len(row) > 1:
        runs = range(0, len(row), FAN)
        for first in runs:
            for i in range(first, min(first + FAN, len(row))):
                for leaf in below[i]:
                    proofs[leaf] += row[first:i] + row[i + 1:first + FAN]
        below = [sum(below[i:i + FAN], []) for i in runs]
        row = [digest("".join(row[i:i + FAN])) for i in runs]
    return row[0]


def expected(rows: list[tuple]) -> list[tuple]:
    """``doc_id, leaf, subroot, root, proof`` for rows of ``doc_id, text, source``."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = defaultdict(list)
    for doc_id, text, source in rows:
        sources[source].append((doc_id is not None, doc_id or 0, digest(field(doc_id) + field(source) + field(text)), doc_id))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    own, subroots = {}, []
    for source in order:
        own[source] = defaultdict(list)
        subroots.append(folded([leaf for _, _, leaf, _ in sorted(sources[source], key=lambda r: r[:3])], own[source]))
    above = defaultdict(list)
    root = folded(subroots, above)
    return [(doc_id, leaf, subroots[k], root, "".join(own[source][i] + above[k])) for k, source in enumerate(order)
            for i, (_, _, leaf, doc_id) in enumerate(sorted(sources[source], key=lambda r: r[:3]))]


def test_proofs_and_changed_records(spark):
    rows = [(i * 7 % 9001, f"text É {i}", "large") for i in range(4500)] + [(i, None, None) for i in range(17)] + [(1, "x", "lone"), (None, "y", "ä")]
    rows += [(i, "z", f"s{i % 20}") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    changed = F.col("doc_id") % 3 == 0
    found = audited(docs.withColumn("received_text", F.when(changed, F.concat("text", F.lit("!"))).otherwise(F.col("text"))),
                    fields=("doc_id", "source")).collect()
    assert {tuple(r)[:5] for r in found} == set(expected(rows)) and len(found) == len(rows)
    texts = {(r[0], r[2]): r[1] for r in rows}
    same = {digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, s, t))): i is None or i % 3 or t is None
            for (i, s), t in texts.items()}
    assert all((r["folded_root"] == r["root"]) == bool(same[r["leaf"]]) for r in found)


def test_places_follow_the_order_of_completion():
    for leaves in (1, 2, 16, 17, 256, 300, 4097):
        nodes = sorted((min((i + 1) * FAN ** level, leaves), level, i) for level in range(height(leaves) + 1) for i in range(width(level, leaves)))
        assert [position(level, i, leaves) for _, level, i in nodes] == list(range(len(nodes)))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string, n_chars int, received_text string")
    assert audited(docs).count() == 0
