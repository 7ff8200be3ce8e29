"""Removing personal data by pattern, and the terms that still give it away by corpus statistics.

Identifiers (e-mail and IP addresses, card and phone numbers) are found by
pattern in whole texts. Then the corpus is asked which words reveal them: a
word written in an identifier's paragraph reveals it if seeing the word leaves at most
``residual_bits`` of uncertainty about the identifier, that is, if most of the
documents with the word show it beside that identifier. Such words are removed
from the documents that hold the identifier. Texts are counted once however
often they are copied, and a word needs ``min_contexts`` of them as evidence.

Defined cases: a null text is treated as empty and stays null when masked;
repeated rows are treated alike and kept; an empty table stays empty. All
columns of the input are passed through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwire.llm.tables import staged
from postwire.operators.common import broadcast_if_small

# Identifier patterns. Runs are possessive and start where a run starts, so time is linear in the text.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
WORD = r"[\p{L}\p{N}]++(?:['-][\p{L}\p{N}]++)*+"

NO_SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string>>"


def matches(text: Column, pattern: Column, rank: int, kind: str) -> Column:
    """All matches with their places in code points, from the lengths of what lies before and between them."""
    parts = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1),
                       lambda hit, gap: F.struct(hit.alias("value"), F.char_length(gap).cast("long").alias("gap")))

    def place(state: Column, part: Column) -> Column:
        """Append the match and move to its end."""
        start = state["at"] + part["gap"]
        end = start + F.char_length(part["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(NO_SPANS).alias("spans"))
    return F.aggregate(F.filter(parts, lambda p: p["value"].isNotNull()), begin, place, lambda state: state["spans"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def identifiers(text: Column) -> Column:
    """The identifiers of a text, sorted by place; a cheap test spares most texts the costly patterns."""
    small = r"0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

    def found(rank: int, kind: str, pattern: str, hint: Column, valid: Callable[[Column], Column]) -> Column:
        """The valid matches of one kind."""
        spans = F.filter(matches(text, F.lit(pattern), rank, kind), lambda s: valid(s["value"]))
        return F.when(hint, spans).otherwise(F.array().cast(NO_SPANS))

    return F.sort_array(F.concat(
        found(0, "email", EMAIL, text.contains("@"), lambda v: F.lit(True)),
        found(1, "ip", IP, text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), lambda v: v.rlike(rf"^{small}(\.{small}){{3}}$")),
        found(2, "card", CARD, text.rlike(r"[0-9](?:[ -]?[0-9]){11}"),
              lambda v: F.char_length(digits(v)).between(12, 19) & F.call_function("luhn_check", digits(v))),
        found(3, "phone", PHONE, text.contains("+"), lambda v: F.char_length(digits(v)).between(9, 15)),
    ))


def revealing_terms(spotted: DataFrame, min_contexts: int = 2, residual_bits: float = 1.0) -> DataFrame:
    """Pairs of identifier and lower-cased word where the word reveals the identifier.

    ``spotted`` has ``row``, ``text`` and its identifiers as ``spans``. All words
    in an identifier's paragraph are candidates; their document frequency is
    counted over the whole corpus. Both counts are of distinct texts.
    """
    digest = F.xxhash64("text")
    first = spotted.groupBy(digest.alias("digest")).agg(F.min("row").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = staged(spotted.select("row", digest.alias("digest")).join(first, "digest").where("row != first").select("row"), "text-copies")
    texts = spotted.join(broadcast_if_small(copies), "row", "left_anti")
    start, end = F.col("span")["start"].cast("int"), F.col("span")["end"].cast("int")
    before = F.substring_index(F.substring("text", F.lit(1), start), "\n", -1)
    after = F.substring_index(F.substring("text", end + 1, F.char_length("text")), "\n", 1)
    # An identifier of fewer texts than that can't gather the evidence, so long lists of contacts are seldom paired with words.
    held = texts.where(F.size("spans") > 0).select(F.explode(F.array_distinct("spans.value")).alias("value"))
    known_well = staged(held.groupBy("value").agg(F.count("*").alias("texts")).where(F.col("texts") >= min_contexts).select("value"), "shared-identifiers")
    spans = texts.where(F.size("spans") > 0).select("row", "text", F.explode("spans").alias("span")).withColumn("value", F.col("span")["value"])
    near = spans.join(broadcast_if_small(known_well), "value", "left_semi").select(
        "row", "value", F.lower(F.concat_ws(" ", before, after)).alias("context"))
    together = near.select("row", "value", F.explode(F.array_distinct(F.regexp_extract_all("context", F.lit(WORD), F.lit(0)))).alias("term")
                           ).distinct().groupBy("value", "term").agg(F.count("*").alias("contexts"))
    candidates = staged(together.where(F.col("contexts") >= min_contexts), "candidate-terms")
    words = texts.select(F.explode_outer(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("term"))
    known = words.join(broadcast_if_small(candidates.select("term").distinct()), "term", "left_semi")
    spread = known.groupBy("term").agg(F.count("*").alias("documents"))
    left_open = F.log2(F.col("documents") / F.col("contexts"))
    return candidates.join(spread, "term").where(left_open <= residual_bits).select("value", "term")


def with_personal_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: identifiers and revealing terms, by place and then kind.

    Only documents that hold an identifier take part in joins; all others keep
    their place.
    """
    own = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"))
    spotted = staged(own.select("own", F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
                     .withColumn("spans", identifiers(F.col("text"))), "identifiers")
    terms = staged(revealing_terms(spotted), "revealing-terms")
    holders = spotted.where(F.size("spans") > 0)
    per_row = (holders.select("row", F.explode("spans.value").alias("value")).join(terms, "value")
               .groupBy("row").agg(F.collect_set("term").alias("terms")))
    edge = r"[\p{L}\p{N}'-]"
    places = F.flatten(F.transform("terms", lambda t: matches(
        F.col("text"), F.concat(F.lit(rf"(?iu)(?<!{edge})\Q"), t, F.lit(rf"\E(?!{edge})")), 4, "term")))
    apart = F.filter(places, lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    widened = holders.join(per_row, "row", "left").withColumn(
        "spans", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.sort_array(F.concat("spans", apart))))
    return spotted.where(F.size("spans") == 0).select("own", "text", "spans").unionByName(
        widened.select("own", "text", "spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping spans the first one shows."""
    def step(state: Column, s: Column) -> Column:
        """Copy what lies before the span, then name the span."""
        between = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        added = F.when(s["start"] >= state["at"], F.concat(state["out"], between, F.lit("<"), s["kind"], F.lit(">"))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), added.alias("out"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, begin, step, lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.char_length(text))))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with the same columns, identifiers and revealing terms masked in ``text``."""
    clean = F.when(F.size("spans") == 0, F.col("own")["text"]).otherwise(masked(F.col("text"), F.col("spans")))
    columns = [clean.alias(c) if c == "text" else F.col("own")[c].alias(c) for c in docs.columns]
    return with_personal_spans(docs).select(*columns)
