"""Rule-based quality filter: one table of thresholds, compiled into one Spark projection.

Every measure is a built-in expression over the whole text; no user function
runs. A document is kept when each rule's measure lies within its limits.

Defined cases: a null or empty text has no words, so every count is 0 and the
document fails the word-count rule. Repeated rows are judged one by one.
Columns of the input other than ``text`` are passed through; a clashing name
is replaced by the measure.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwire.llm.tables import spaced_words


class Rule(NamedTuple):
    """Limits for one measure, both inclusive; None leaves a side open."""

    measure: str
    least: float | None = None
    most: float | None = None


# Very common words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "auf",
    "le", "la", "les", "de", "des", "et", "un", "une", "que", "pour",
    "el", "los", "las", "y", "en", "por", "con", "del", "se", "para",
)

RULES = (
    Rule("n_words", least=50),
    Rule("repeat_word_ratio", most=0.5),
    Rule("mean_word_chars", least=2, most=25),
    Rule("symbol_ratio", most=0.2),
    Rule("stop_word_ratio", least=0.01),
    Rule("dup_line_ratio", most=0.5),
)


def with_text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts and ratios that rules refer to.

    ``n_repeat_words`` counts the words that lie in a 3-word window found at
    least twice in the text. Windows are compared by a 64-bit hash, sorted
    with their positions, so the work stays n log n for very long texts.
    """
    text, words, windows = F.coalesce("text", F.lit("")), F.col("_words"), F.col("_windows")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\t-\r ]"))
    window = F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))
    again = F.filter(windows, lambda x, i: F.coalesce(x["hash"] == F.get(windows, i - 1)["hash"], F.lit(False))
                     | F.coalesce(x["hash"] == F.get(windows, i + 1)["hash"], F.lit(False)))
    starts = F.col("_starts")
    covered = F.transform(starts, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - x, F.lit(3))))
    n = F.greatest(F.col("n_words"), F.lit(1))
    return (
        docs.withColumn("_words", spaced_words(text))
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("_windows", F.sort_array(F.slice(window, 1, F.greatest(F.size("_words") - 2, F.lit(0)))))
        .withColumn("_starts", F.sort_array(F.transform(again, lambda x: x["at"])))
        .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", (F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x))
        .withColumn("mean_word_chars", F.col("word_chars") / n)
        .withColumn("symbol_ratio", F.col("n_symbols") / n)
        .withColumn("repeat_word_ratio", F.col("n_repeat_words") / n)
        .withColumn("dup_line_ratio", F.col("n_dup_lines") / F.greatest(F.size("_lines"), F.lit(1)))
        .withColumn("stop_word_ratio", F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))) / n)
        .drop("_words", "_lines", "_windows", "_starts")
    )


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one boolean expression over the measures."""
    checks = [F.col(r.measure) >= r.least for r in rules if r.least is not None]
    checks += [F.col(r.measure) <= r.most for r in rules if r.most is not None]
    verdict = F.lit(True)
    for check in checks:
        verdict = verdict & check
    return verdict


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document with its measures and ``kept``, the verdict of all rules."""
    return with_text_measures(docs).withColumn("kept", passes(rules))


def kept_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with their own columns only."""
    own = [f"own.{c}" for c in (f"`{c}`" for c in docs.columns)]
    packed = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"))
    # The row id is never negative. It keeps the optimizer from moving the filter below the
    # measures, where it would repeat all of their expressions.
    verdict = F.col("kept") & (F.monotonically_increasing_id() >= 0)
    return judged(packed, rules).withColumn("kept", verdict).where("kept").select(*own)
