"""Credentials in source and configuration text, found by reading it as assignments.

Known credential shapes are matched by pattern. Beyond them, texts are read as
pairs of a name and a literal: assignments with or without a type, JSON and
shell forms, subscripts, YAML blocks and XML elements; of literals that are
added up, each part counts. A name that is assigned another name takes over its
literal, wherever in the text that is defined, and each literal is scored by how
sensitive the names are that lead to it.

Defined cases: a null text is empty and has no findings; texts of any length are
read whole, in time linear in it; repeated rows are scanned one by one; columns
other than ``doc_id`` and ``text`` are not read; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Executors get this module's functions by value, so they don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# A name, an assignment sign, with a type before it or not, and the prefix of a quoted literal; the value follows.
NAMED = re.compile(r"""(?<![\w.-])([A-Za-z_][\w.-]*+)["']?\]?[ \t]*+
    (?::[ \t]*+[A-Za-z_][\w.]*+(?:\[[\w., |]*+\])?+(?:[ ]\|[ ]\w++)*+[ \t]++=[ \t]*+(?=[rbfuRBFU]{0,2}["'])|:=|=>|=|:)
    [ \t]*+(?:[rbfuRBFU]{1,2}(?=["']))?""", re.ASCII | re.VERBOSE)
# What goes on after a literal with another one, and the lines of a YAML block value.
ADDED = re.compile(r"""[ \t]*+\+[ \t]*+[rbfuRBFU]{0,2}(?=["'])""")
BLOCK = re.compile(r"[|>][+-]?[ \t]*+\n([ \t]++)(?=\S)")
ELEMENT = re.compile(r"<([A-Za-z_][\w.-]*+)>([^<]++)</\1>", re.ASCII)
BARE = re.compile(r"""[^\s"',;)\]}]++""")
# What a quoted literal holds, up to its closing quote.
QUOTED = {q: re.compile(rf"[^{q}\\]*+(?:\\.[^{q}\\]*+)*+(?={q})", re.DOTALL) for q in "\"'"}

# How much a part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "private": 0.6, "auth": 0.5, "key": 0.5, "bearer": 0.8, "signature": 0.4,
}

KINDS = ("assign", "access", "hex", "literal")
SCHEMA = "doc_id long, findings array<struct<kind:string,start:long,`end`:long,name:string,score:double>>"


def sensitivity(name: str) -> float:
    """The highest weight among a name's parts: snake_case, kebab-case, dotted or camelCase."""
    parts = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)
    joined = [a + b for a, b in zip(parts, parts[1:])]
    return max((SENSITIVE.get(p.lower(), 0.0) for p in parts + joined), default=0.0)


def randomness(literal: str) -> float:
    """Entropy of the literal's characters, 0 to 1; words and placeholders score low."""
    counts = Counter(literal)
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values())
    return min(1.0, bits / 4)


def assignments(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Names with the place of the value each is given, and whether that is quoted.

    A literal over several lines may start at a stray apostrophe, so what it
    holds is read for assignments too. Literals in the same kind of quotes
    never overlap, which keeps the time linear.
    """
    at, name = 0, None
    while True:
        added = ADDED.match(text, at) if name else None
        if not added:
            named = NAMED.search(text, at)
            if not named:
                break
            name = named[1]
        at = start = (added or named).end()
        quote = text[start:start + 1]
        if quote not in QUOTED:
            if block := BLOCK.match(text, start):
                start = at = block.end()
                while (line := text.find("\n", at)) >= 0 and text.startswith(block[1], line + 1):
                    at = line + 1
                at = line if line >= 0 else len(text)
                yield name, start, at, True
            elif bare := BARE.match(text, start):
                at = bare.end()
                yield name, start, at, False
            name = None
            continue
        if text.startswith(3 * quote, start):
            start, end = start + 3, text.find(3 * quote, start + 3)
        else:
            start += 1
            held = QUOTED[quote].match(text, start)
            end = held.end() if held else text.find(quote, start)
        at, found = start, name
        name = None
        if end > start:
            yield found, start, end, True
            if "\n" not in text[start:end]:
                at, name = end + 1, found


def literals(text: str, least: float = 0.5) -> Iterator[tuple[str, int, int, str, float]]:
    """Literals that sensitive names lead to, through other names where one is assigned to another."""
    places: dict[str, tuple[int, int, str]] = {}
    weight: dict[tuple[int, int, str], tuple[float, str]] = {}
    later: list[tuple[str, tuple[int, int, str]]] = []

    def leads(name: str, literal: tuple[int, int, str]) -> None:
        weight[literal] = max(weight.get(literal, (0.0, "")), (sensitivity(name), name))

    for name, start, end, quoted in assignments(text):
        value = text[start:end]
        literal = None if quoted else places.get(value)
        if not literal and not quoted:
            later.append((name, (start, end, value)))
            continue
        places[name] = literal or (start, end, value)
        leads(name, places[name])
    for name, own in later:  # the name may stand for a literal that comes after it
        leads(name, places.get(own[2], own))
    if "</" in text:
        for element in ELEMENT.finditer(text):
            leads(element[1], (*element.span(2), element[2]))
    for (start, end, value), (sensitive, name) in weight.items():
        score = sensitive * randomness(value)
        if len(value) >= 6 and score >= least:
            yield "literal", start, end, name, round(score, 4)


def findings(text: str) -> list[tuple[str, int, int, str, float]]:
    """All findings of one text, by place and then kind; cheap tests spare most texts the patterns."""
    found = [("hex", m.start(), m.end(), "", 0.5) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), "", 1.0) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if "=" in text or ":" in text or "</" in text:
        found += [("assign", m.start(), m.end(), m[1].lower(), 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        found += literals(text)
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def secret_scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``findings`` (kind, start, end, name, score) of every document; places in code points."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Scan one batch of texts after another."""
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "findings": [findings(t or "") for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(scan, SCHEMA)
