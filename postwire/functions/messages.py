"""Decoding raw JSON payloads into typed posts, and encoding posts back to JSON.

Every payload is parsed once, with each of the seven fields kept as VARIANT
so its JSON type stays known. Types are applied afterwards: a quoted number, a
fraction or an integer beyond INT becomes null, ``"true"`` is not a boolean, a
number given for ``text`` becomes its text, and the quarantine rules can still
tell an absent key from a wrongly typed value. Because no field conversion can
fail during the parse, the parser's corrupt-record column marks exactly the
payloads that are not one JSON object. Keys are case-sensitive, unknown keys
are ignored, the last of a repeated key wins and single-quoted keys are
accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwire.functions import timestamps
from postwire.schema import POST_FIELDS, PROCESSED_COLUMNS

CORRUPT = "_corrupt_record"



def parse_schema(fields: tuple[str, ...] = POST_FIELDS) -> str:
    """Parser schema: the given fields as VARIANT, plus the corrupt-record column.

    The parser skips keys outside the schema, and a malformed payload still
    fills the corrupt-record column, so parsing only the fields a job reads
    decodes them exactly as a full parse would, with less work per message.
    """
    return ", ".join(f"{f} VARIANT" for f in fields) + f", {CORRUPT} STRING"


PARSE_SCHEMA = parse_schema()
PARSE_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}

SCHEMA_KEYS = frozenset(POST_FIELDS)

PROCESSED_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"
RAW_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
RAW_TS_FORMAT_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def payload_to_text(value: Column) -> Column:
    """The payload bytes read as UTF-8 text, unchanged; null stays null."""
    return value.cast("string")


def parse_payload(value: Column, fields: tuple[str, ...] = POST_FIELDS) -> Column:
    """Parse a payload (binary or string) once; the result feeds every other helper here."""
    return F.from_json(payload_to_text(value), parse_schema(fields), PARSE_OPTIONS)


def is_object(parsed: Column) -> Column:
    """True when the payload was one JSON object (not empty, truncated, other text or an array)."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def int_from_variant(value: Column) -> Column:
    """A JSON integer within INT range; quoted, fractional, too large or null values give null."""
    return F.when(timestamps.variant_kind(value) == "BIGINT", F.try_variant_get(value, "$", "int"))


def text_from_variant(value: Column) -> Column:
    """A JSON string as is; any other non-null JSON value as its text."""
    kind = timestamps.variant_kind(value)
    return (
        F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
        .when(kind != "VOID", value.cast("string"))
    )


def bool_from_variant(value: Column) -> Column:
    """A JSON boolean; anything else (including ``"true"``) gives null."""
    return F.when(timestamps.variant_kind(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def record_from_parsed(parsed: Column) -> Column:
    """The seven typed post fields, in schema order, from a parsed payload."""
    return F.struct(*[typed_field(parsed, f).alias(f) for f in POST_FIELDS])


def typed_field(parsed: Column, name: str) -> Column:
    """One typed post field from a parsed payload."""
    if name in ("id", "author_id", "likes", "retweets"):
        return int_from_variant(parsed[name])
    if name == "created_at":
        return timestamps.created_at_from_variant(parsed[name])
    if name == "edited":
        return bool_from_variant(parsed[name])
    return text_from_variant(parsed[name])


def with_parsed(messages: DataFrame, keep: tuple[str, ...], column: str = "_p",
                fields: tuple[str, ...] = POST_FIELDS) -> DataFrame:
    """``keep`` columns plus the payload parsed for ``fields`` in its own column.

    The parse is produced by a one-element ``inline`` generator. A filter on
    decoded fields cannot be pushed below a generator's output, so Catalyst
    cannot copy ``from_json`` into each predicate: every payload is parsed
    exactly once however many fields and predicates use it.
    """
    # An object inside a field may repeat a key; that must not make the whole payload unreadable.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.array(F.struct(parse_payload(F.col("value"), fields).alias(column)))
    return messages.select(*keep, F.inline(wrapped))


def decode_fields(messages: DataFrame, keep: tuple[str, ...], fields: tuple[str, ...] = POST_FIELDS) -> DataFrame:
    """``keep`` columns plus the requested typed post fields as columns, parsing only those fields."""
    parsed = with_parsed(messages, keep, fields=tuple(fields))
    return parsed.select(*keep, *[typed_field(F.col("_p"), f).alias(f) for f in fields])


def decode_json(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """One row per message: the ``keep`` columns and ``record``, the decoded post struct."""
    return with_parsed(messages, keep).select(*keep, record_from_parsed(F.col("_p")).alias("record"))


def flatten_record(decoded: DataFrame, column: str = "record") -> DataFrame:
    """Expand the record struct into seven columns in schema order; a null record gives nulls."""
    others = [c for c in decoded.columns if c != column]
    fields = [F.col(column)[f].alias(f) for f in POST_FIELDS]
    return decoded.select(*others, *fields)


def encode_processed(posts: DataFrame) -> DataFrame:
    """Pack the five processed fields into one compact JSON ``value`` column (null keys left out)."""
    return posts.select(processed_value(*[F.col(c) for c in PROCESSED_COLUMNS]).alias("value"))


def processed_value(author_id: Column, created_at: Column, likes: Column, retweets: Column, text: Column) -> Column:
    """The consumer's output JSON: keys in processed order, created_at to milliseconds, no zone."""
    packed = F.struct(
        author_id.alias("author_id"),
        created_at.alias("created_at"),
        likes.alias("likes"),
        retweets.alias("retweets"),
        text.alias("text"),
    )
    return F.to_json(packed, {"timestampNTZFormat": PROCESSED_TS_FORMAT})


def _sorted_struct(columns: dict[str, Column]) -> Column:
    return F.struct(*[columns[k].alias(k) for k in sorted(columns)])


def raw_value(record: dict[str, Column]) -> Column:
    """The producer's message JSON: seven keys sorted, created_at whole seconds with ``Z``."""
    return F.to_json(_sorted_struct(record), {"timestampNTZFormat": RAW_TS_FORMAT})


def encode_raw(posts: DataFrame) -> DataFrame:
    """Export posts as raw producer messages in a ``value`` string column."""
    return posts.select(raw_value({f: F.col(f) for f in POST_FIELDS}).alias("value"))


def canonical_value(record: Column) -> Column:
    """Canonical JSON for a decoded record: sorted keys, UTC ``Z`` timestamps, microseconds only when present."""
    fields = {f: record[f] for f in POST_FIELDS}
    packed = _sorted_struct(fields)
    seconds = F.extract(F.lit("SECOND"), record["created_at"])
    has_fraction = seconds != F.floor(seconds)
    whole = F.to_json(packed, {"timestampNTZFormat": RAW_TS_FORMAT})
    fractional = F.to_json(packed, {"timestampNTZFormat": RAW_TS_FORMAT_MICROS})
    return F.when(F.coalesce(has_fraction, F.lit(False)), fractional).otherwise(whole)


def payload_keys(value: Column) -> Column:
    """Top-level key names of a JSON object payload, in order, repeats kept; null if not an object."""
    return F.json_object_keys(payload_to_text(value))
