"""The training-corpus pipeline: from raw documents to packed token sequences.

Each stage is a function of ``(spark, docs, sf_dir)``; its result is written as
Parquet and read again as the next stage's documents, so a lost executor never
costs more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postwire.llm import decontamination, near_duplicates, packing, quality_rules, sanitise
from postwire.llm.queries import tokenizer_file
from postwire.llm.tables import staged
from postwire.sources.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return quality_rules.kept_documents(docs)


def duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def benchmark_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a question of the ``benchmark`` table."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def privacy_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return sanitise.sanitised(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and cut them into fixed windows: one row per piece, with its token ids."""
    return packing.packed(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", duplicate_stage),
    ("benchmark decontamination", benchmark_stage),
    ("personal data", privacy_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages in turn to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
