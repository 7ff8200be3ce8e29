"""The corpus queries over whole tables, against plain Python that states the same result."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from postwire.llm import queries

SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["sf0.001", "odd", "strange"])
def folder(request, tmp_path_factory):
    """A folder of tables; the last one is made up here, of texts that patterns easily get wrong."""
    data = os.environ["TEST_DATA_DIR"]
    if request.param != "strange":
        return f"{data}/{request.param}"
    path = tmp_path_factory.mktemp("strange")
    texts = [None, "", " \n\t", "a", "a b c", "A  b\nC", "é ß 😀 x@y.zz 1.2.3.4", "4111 1111 1111 1111 and +49 (30) 1234-5678.", "999.1.1.1 1.1.1.1.1",
             "api-key: 'abc123' password = short SECRET=longer==", "AKIA" + "X9" * 12, "deadbeef" * 4 + " cc by CC-BY general public license!",
             "all rights reserved all  rights\treserved", "x\n\nx\nx y\n" * 3, "🙂token: 'abcdefgh' " * 20, "w " * 3000, "b@c.de" * 50]
    ids = list(range(1, len(texts) + 1))
    pq.write_table(pa.table({"doc_id": pa.array(ids, pa.int64()), "text": texts, "lang": pa.array([None] * len(ids), pa.string()),
                             "source": [None if i % 3 else "s" for i in ids], "n_chars": pa.array(ids, pa.int32())}), f"{path}/documents.parquet")
    vectors = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 0.0], [0.5, 1.0], [0.5, 1.0], [0.25, -3.0], [8.0, 2.0], [1.0]]
    pq.write_table(pa.table({"vec_id": pa.array(range(len(vectors)), pa.int64()), "embedding": pa.array(vectors, pa.list_(pa.float32()))}),
                   f"{path}/embeddings.parquet")
    return str(path)


@pytest.fixture(scope="module")
def documents(folder) -> list[dict]:
    return pq.read_table(f"{folder}/documents.parquet").to_pylist()


def differences(found, expected) -> list[tuple]:
    """The first rows that only one side has; short, since pytest takes minutes to show how long lists differ."""
    found, expected = Counter(map(tuple, found)), Counter(map(tuple, expected))
    return [("found", *r) for r in list(found - expected)[:3]] + [("expected", *r) for r in list(expected - found)[:3]]


def compare(spark, query, folder, columns, expected):
    assert not differences(query(spark, folder).select(*columns).collect(), expected)


def test_exact_duplicates(spark, folder, documents):
    groups = defaultdict(list)
    for row in documents:
        text = row["text"] or ""
        bare = hashlib.sha256(text.translate({ord(c): None for c in SPACE}).encode()).hexdigest()
        groups[bare].append((-len(text), row["doc_id"]))
    expected = [(i, min(g)[1], len(g), digest) for digest, g in groups.items() for _, i in g]
    compare(spark, queries.exact_duplicates, folder, ["doc_id", "keep_id", "group_size", "text_sha256"], expected)
    kept = [r["text_sha256"] for r in queries.exact_duplicates(spark, folder).where("kept and doc_id = keep_id").collect()]
    assert len(kept) == len(groups) and set(kept) == set(groups)


def test_whitened_embeddings(spark, folder):
    rows = pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
    vectors = [(r["vec_id"], [int(np.floor(64 * float(c))) + 1_000_000 for c in r["embedding"]]) for r in rows
               if r["embedding"] and all(c is not None and np.isfinite(c) for c in r["embedding"])]
    width = Counter(len(x) for _, x in vectors).most_common(1)[0][0]
    vectors = [(i, x) for i, x in vectors if len(x) == width]
    fit = np.array(sorted({tuple(x) for _, x in vectors}))
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov((fit - sums / n).T, bias=True))
    order = np.argsort(-values)[:16]
    order = order[values[order] > 1e-12 * values.sum()]
    expected = []
    for i, x in vectors:
        x = np.array(x)
        white = np.abs((x - sums / n) @ directions[:, order] / np.sqrt(values[order]))
        expected += [(i, k + 1, n, int(((n * x - sums) ** 2).sum()), w, values[order[k]] / values.sum()) for k, w in enumerate(white)]
    found = queries.whitened_embeddings(spark, folder).collect()
    assert max(r["identity_error"] for r in found) < 1e-9
    found = sorted((r["vec_id"], r["component"], r["n"], r["deviation"], abs(r["whitened"]), r["explained"]) for r in found)
    assert not differences((f[:4] for f in found), (e[:4] for e in expected))
    assert np.allclose([f[4:] for f in found], [e[4:] for e in sorted(expected)], atol=1e-7)


def test_quality_rules(spark, folder, documents):
    def counted(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        many, inside, seen, again = Counter(windows), set(), set(), 0
        for i, w in enumerate(windows):
            inside.update(range(i, i + 3) if many[w] > 1 else ())
        for line in (text or "").split("\n"):
            again += line in seen and bool(line.strip(SPACE))
            seen.add(line)
        failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(inside), failed

    found = queries.quality_rules_report(spark, folder).collect()
    assert not any(r["kept"] and r["base_failed"] for r in found)
    assert not differences((r[:-1] for r in found), [(r["doc_id"], *counted(r["text"])) for r in documents])


def test_licence_phrases(spark, folder, documents):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

    def counted(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        found = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in found] or [None]
        return len(words), len(found), min(places), max(places), ",".join(sorted({label for _, label in found}))

    compare(spark, queries.licence_report, folder, ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"],
            [(r["doc_id"], *counted(r["text"])) for r in documents])
    for row in queries.licence_report(spark, folder).collect():
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def spans_digest(kinds, spans):
    text = ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted((a, kinds.index(k), k, b) for k, a, b in spans))
    return hashlib.sha256(text.encode()).hexdigest()


def test_secrets(spark, folder, documents):
    patterns = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)}

    def counted(text):
        spans = [(k, *m.span()) for k, (p, fits) in patterns.items() for m in re.finditer(p, text or "", re.ASCII) if fits(m)]
        many = Counter(k for k, _, _ in spans)
        return *(many[k] for k in patterns), spans_digest(list(patterns), spans)

    compare(spark, queries.secret_report, folder, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"],
            [(r["doc_id"], *counted(r["text"])) for r in documents])


def test_personal_data(spark, folder, documents):
    def digits(m):
        return [int(c) for c in m[0] if c in "0123456789"]

    def luhn(m):
        found = digits(m)[::-1]
        return 12 <= len(found) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(found)) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", luhn), "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}

    def counted(text):
        spans = [(k, *m.span()) for k, (p, fits) in patterns.items() for m in re.finditer(p, text or "") if fits(m)]
        many = Counter(k for k, _, _ in spans)
        return *(many[k] for k in patterns), spans_digest(list(patterns), spans)

    compare(spark, queries.personal_data, folder, ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"],
            [(r["doc_id"], *counted(r["text"])) for r in documents])


def test_near_duplicates(spark, folder, documents):
    sets = []
    for row in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", (row["text"] or "").translate(LOWER))
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    held, roots = defaultdict(list), list(range(len(sets)))

    def root(i):
        while roots[i] != i:
            i = roots[i]
        return i

    for i, own in enumerate(sets):
        common = Counter(j for gram in own for j in held[gram])
        for gram in own:
            held[gram].append(i)
        for j, n in common.items():
            if 100 * n >= 80 * (len(own) + len(sets[j]) - n):
                roots[root(i)] = root(j)
    first_of = {}
    for i, row in enumerate(documents):  # rows with one doc_id are one document
        roots[root(i)] = root(first_of.setdefault(row["doc_id"], i))
    least = {}
    for i, row in enumerate(documents):
        least[root(i)] = min(least.get(root(i), row["doc_id"]), row["doc_id"])
    expected = [(r["doc_id"], len(s), least[root(i)]) for i, (r, s) in enumerate(zip(documents, sets))]
    compare(spark, queries.near_duplicates, folder, ["doc_id", "n_shingles", "component_id"], expected)


def test_shards(spark, folder, documents):
    rows = queries.shard_assignment(spark, folder).collect()
    size = lambda r: len((r["text"] or "").encode()) + 1
    assert not differences(((r["doc_id"], r["size"], r["text_crc32"]) for r in rows),
                           ((r["doc_id"], size(r), zlib.crc32((r["text"] or "").encode())) for r in documents))
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r["slot"])
        assert 0 <= r["shard"] < 8
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())


def test_the_shard_map_is_kept_from_run_to_run(spark, tmp_path):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    first, second = ({r["doc_id"]: (r["shard"], r["size"], r["map_version"]) for r in
                      queries.shard_assignment(spark, folder, str(tmp_path / "maps")).collect()} for _ in range(2))
    assert {v for _, _, v in first.values()} == {1} and {v for _, _, v in second.values()} == {2}
    moved = sum(size for doc_id, (shard, size, _) in second.items() if first[doc_id][0] != shard)
    assert moved < 0.15 * sum(size for _, size, _ in second.values())


def test_packed_pieces(spark, folder, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    expected = Counter()
    ids = {}
    for row in documents:
        own = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        ids.setdefault(row["doc_id"], set()).add(own.tobytes())
        expected[row["doc_id"], len(own)] += len(own)
    found, filled = Counter(), defaultdict(list)
    for p in queries.packed_pieces(spark, folder).collect():
        found[p["doc_id"], p["doc_tokens"]] += p["length"]
        filled[p["sequence_id"]].append((p["offset"], p["length"]))
        assert p["ids_crc32"] in {zlib.crc32(i[4 * p["start"]:4 * (p["start"] + p["length"])]) for i in ids[p["doc_id"]]}
    assert not differences(found.items(), expected.items())
    for pieces in filled.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))] and sum(n for _, n in pieces) <= 4096
    assert len(filled) == -(-sum(expected.values()) // 4096)


@pytest.mark.parametrize("name", ["exact_duplicates", "quality_rules_report", "licence_report", "secret_report", "personal_data",
                                  "near_duplicates", "shard_assignment", "packed_pieces", "whitened_embeddings"])
def test_empty_tables(spark, tmp_path, name):
    for table in ("documents", "embeddings"):
        pq.write_table(pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{table}.parquet").slice(0, 0), f"{tmp_path}/{table}.parquet")
    assert getattr(queries, name)(spark, str(tmp_path)).count() == 0
