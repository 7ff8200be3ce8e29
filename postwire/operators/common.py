"""Helpers shared by the operators: message de-duplication and checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwire.functions.messages import decode_fields
from postwire.schema import POSITION, POST_FIELDS
from postwire.sources.tables import is_distinct_decoded

# A side is broadcast only when its row count is known to be at most this.
BROADCAST_MAX_ROWS = 100_000


def once_per_position(rows: DataFrame, *more: str) -> DataFrame:
    """``rows`` with one row per topic position (and ``more`` columns); input marked as distinct is returned as it is.

    Copies at one position are identical, so any copy will do.
    """
    return rows if is_distinct_decoded(rows) else rows.dropDuplicates([*POSITION, *more])


def distinct_messages(raw: DataFrame) -> DataFrame:
    """One row per topic position of the raw messages."""
    return once_per_position(raw)


def decoded_messages(raw: DataFrame, fields: tuple[str, ...] = POST_FIELDS, extra: tuple[str, ...] = (),
                     by: dict[str, Column] | None = None) -> DataFrame:
    """Distinct messages with the requested decoded post fields as columns.

    The payload is decoded before de-duplication and only the requested fields
    cross the shuffle, so the exchange carries narrow rows instead of payloads.
    Input marked with :func:`mark_distinct_decoded` is used as it is.

    ``by`` adds key columns, made from the position and the fields, and leaves
    out messages with a null key. The shuffle that finds copies then also brings
    messages with equal keys together, so grouping by the keys needs no second
    one. The keys themselves don't cross it: they are made again behind it. No
    key may be so common that its messages are too many for one task.
    """
    rows = decoded_rows(raw, fields, extra)
    if not by:
        return once_per_position(rows)
    for key in by.values():
        rows = rows.where(key.isNotNull())
    if is_distinct_decoded(rows):
        return rows.withColumns(by)
    # Copies are found by sorting: a hash aggregation after the shuffle would hold all rows twice.
    # The other columns in the sort keep the shuffle the same, and so run once, whichever of them each use reads.
    copies = Window.partitionBy(*by, *POSITION).orderBy(*extra, *fields)
    keyed = rows.repartition(*by.values()).withColumns(by)
    return keyed.withColumn("copy", F.row_number().over(copies)).where("copy = 1").drop("copy")


def decoded_rows(raw: DataFrame, fields: tuple[str, ...] = POST_FIELDS, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every message row with the requested decoded fields, copies kept, for results copies cannot change."""
    if is_distinct_decoded(raw):
        return raw.select(*POSITION, *extra, *fields)
    return decode_fields(raw, (*POSITION, *extra), fields)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    Counting stops early: ``limit(max_rows + 1)`` bounds the check's work.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Reference SQL (DuckDB) for distinct_messages over the landed topic: copies at
# one position are identical, so a distinct over all columns keeps one each.
DEDUPE_REDELIVERIES_SQL = "SELECT DISTINCT * FROM raw_topic"
