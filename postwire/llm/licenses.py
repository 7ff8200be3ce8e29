"""Licence notices found by diagonal voting over rolling word pairs.

Every pair of neighbouring words in a text is hashed and joined with the word
pairs of the known notices. A hit votes for its diagonal, the word position in
the text minus the position in the notice. A complete diagonal is the notice
word for word; neighbouring diagonals are merged, so that a notice with a word
added or left out still gathers its votes. Hits are verified on the words
themselves, not on hashes alone. Only row numbers, word positions and votes are
carried on from there, never texts.

Defined cases: null and empty texts have no words and no labels. Each input
row gives one output row, repeated rows included. The notices are a fixed,
small table, so their side of the join is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwire.llm.tables import lower_ascii

# Phrases whose every exact place is counted, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Sentences that declare a licence, with its label; close variants count too.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    # Headings and opening words of the licences themselves.
    "apache license version 2 0 january 2004": "apache-2.0",
    "gnu general public license version 3 29 june 2007": "gpl-3.0",
    "gnu general public license version 2 june 1991": "gpl-2.0",
    "gnu lesser general public license version 3 29 june 2007": "lgpl",
    "gnu affero general public license version 3 19 november 2007": "agpl-3.0",
    "mozilla public license version 2 0": "mpl-2.0",
    "eclipse public license v 2 0": "epl-2.0",
    "boost software license version 1 0": "bsl-1.0",
    "creative commons attribution 4 0 international": "cc-by-4.0",
    "creative commons attribution sharealike 4 0 international": "cc-by-sa-4.0",
    "creative commons attribution noncommercial 4 0 international": "cc-by-nc-4.0",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

# Characters between words, once A-Z are lower-cased.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Position that stands for the row itself among its word pairs.
ROW = -1

# Word pairs of the longest notice: votes are kept as the bits of one number.
LONGEST = 63


def notice_table(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """The word pairs of each phrase and notice by place, with one entry that matches every text's own row; and their labels."""
    pairs, labels = [f"({ROW}, {ROW}, null, null)"], []
    for number, (wording, label) in enumerate([*phrases.items(), *notices.items()]):
        words = wording.split()
        if not 2 <= len(words) <= LONGEST + 1:
            raise ValueError(f"a phrase or notice has 2 to {LONGEST + 1} words: {wording}")
        pairs += [f"({number}, {i}, '{a}', '{b}')" for i, (a, b) in enumerate(zip(words, words[1:]))]
        labels.append(f"({number}, '{label}', {number < len(phrases)}, {len(words) - 1})")
    table = spark.sql("SELECT * FROM VALUES " + ", ".join(pairs) + " AS t(notice, place, first, second)")
    return (table.withColumn("hash", F.when(F.col("place") == ROW, F.lit(ROW).cast("long")).otherwise(F.xxhash64("first", "second"))),
            spark.sql("SELECT * FROM VALUES " + ", ".join(labels) + " AS t(notice, label, exact, pairs)"))


def licence_scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                 shift: int = 2, coverage: float = 0.8) -> DataFrame:
    """Per document: word count, exact phrase places, and the notices found.

    Returns ``doc_id, n_words, places`` (array of label, first, last word) and
    ``notices`` (array of label, first, last word, share of the notice's word
    pairs found). A notice counts from ``coverage`` on; diagonals at most
    ``shift`` apart are one finding. Where notices of different licences
    overlap, such as two versions of one, only the fullest stands.
    """
    table, labels = notice_table(docs.sparkSession, phrases, notices)
    words = F.filter(F.split(lower_ascii(F.coalesce("text", F.lit(""))), BETWEEN), lambda w: w != "")
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words.alias("words"))
    own = F.array(F.struct(F.lit(None).cast("string").alias("first"), F.lit(None).cast("string").alias("second")))
    pairs = F.concat(own, F.transform("words", lambda w, i: F.struct(w.alias("first"), F.get(F.col("words"), i + 1).alias("second"))))
    rolled = texts.select("doc_id", "row", F.size("words").alias("n_words"), F.posexplode(pairs).alias("at", "pair")).select(
        "doc_id", "row", "n_words", (F.col("at") - 1).alias("at"), "pair.first", "pair.second").withColumn(
        "hash", F.when(F.col("at") == ROW, F.lit(ROW).cast("long")).otherwise(F.xxhash64("first", "second")))
    same = (table["first"] == rolled["first"]) & (table["second"] == rolled["second"])
    hits = rolled.join(F.broadcast(table), "hash").where((table["notice"] == ROW) & (F.col("at") == ROW) | same)
    diagonals = hits.groupBy("row", "notice", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.min("at").alias("first_at"),
        F.max(F.col("at") + 1).alias("last_at"), F.bit_or(F.expr("shiftleft(1L, greatest(place, 0))")).alias("found"))
    along = Window.partitionBy("row", "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > shift, F.lit(True)) | F.col("exact")
    merged = diagonals.join(F.broadcast(labels), "notice", "left").withColumn("run", F.sum(apart.cast("int")).over(along)).groupBy(
        "row", "notice", "run").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.min("first_at").cast("long").alias("first"),
        F.max("last_at").cast("long").alias("last"), F.bit_count(F.bit_or("found")).alias("votes")).join(F.broadcast(labels), "notice", "left")
    share = F.col("votes") / F.col("pairs")
    found = merged.withColumn("share", share).where(
        (F.col("notice") == ROW) | F.when(F.col("exact"), F.col("share") == 1).otherwise(F.col("share") >= coverage))
    rank = F.struct("share", "votes", "first", "last", "label")
    # Every notice that overlaps another one starts within its reach.
    reach = max(len(n.split()) for n in notices) + shift if notices else 0
    beside = Window.partitionBy("row", F.coalesce("exact", F.lit(True))).orderBy("first").rangeBetween(-2 * reach, 2 * reach)
    fuller = F.exists(F.collect_list(rank).over(beside), lambda o: (
        (o["label"] != F.col("label")) & (o["first"] <= F.col("last")) & (o["last"] >= F.col("first"))
        & ((o["share"] > F.col("share")) | (o["share"] == F.col("share")) & (o["votes"] > F.col("votes")))))
    stands = found.withColumn("beaten", F.when(~F.col("exact"), fuller).otherwise(F.lit(False)))
    return stands.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").cast("long").alias("n_words"),
        F.collect_list(F.when(F.col("exact"), F.struct("label", "first", "last"))).alias("places"),
        F.collect_list(F.when(~F.col("exact") & ~F.col("beaten"), F.struct("label", "first", "last", "share"))).alias("notices")).drop("row")
