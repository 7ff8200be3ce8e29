"""Reading ``created_at`` from a JSON value without depending on the session time zone.

The payload writes ``created_at`` as RFC 3339 text (``Z``, a numeric offset, or no
zone, which is read as UTC), or as a bare number of epoch seconds. The result is
the UTC wall-clock time as ``TIMESTAMP_NTZ``, with fractions kept to the
microsecond. Anything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 date-time: date, 'T', time, optional fraction, optional zone.
RFC3339_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?\z"
OFFSET_PATTERN = r"([+-])([0-9]{2}):([0-9]{2})\z"
FRACTION_PATTERN = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}\."

NUMERIC_KINDS = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")

# Whole seconds from 0001-01-01 to 9999-12-31, the span a timestamp can hold.
_MIN_EPOCH_SECONDS = -62135596800
_MAX_EPOCH_SECONDS = 253402300799


def variant_kind(value: Column) -> Column:
    """The JSON type of a VARIANT field: 'STRING', 'BIGINT', 'VOID' (JSON null), ...; null if absent."""
    return F.schema_of_variant(value)


def _is_numeric(kind: Column) -> Column:
    return kind.isin(*NUMERIC_KINDS) | kind.startswith("DECIMAL")


def micros_to_ntz(micros: Column) -> Column:
    """Epoch microseconds as a UTC wall-clock TIMESTAMP_NTZ."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros, epoch)


def ntz_to_micros(wall: Column) -> Column:
    """Microseconds from the epoch to a UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall)


def text_to_utc_ntz(text: Column) -> Column:
    """Parse RFC 3339 text to UTC wall-clock NTZ; zoneless text is UTC; invalid dates give null."""
    # Most texts end with Z and need no more than the cast. The pattern fixes where an offset's parts lie.
    sign = F.substring(text, -6, 1)
    wall = F.unix_micros(F.concat(F.substring(text, F.lit(1), F.char_length(text) - 6), F.lit("Z")).try_cast("timestamp"))
    minutes = F.substring(text, -5, 2).try_cast("bigint") * 60 + F.substring(text, -2, 2).try_cast("bigint")
    # The offset is subtracted here: Spark's own time zones stop at 18 hours.
    micros = (F.when(text.endswith("Z"), F.unix_micros(text.try_cast("timestamp")))
              .when(sign == "+", wall - minutes * 60_000_000)
              .when(sign == "-", wall + minutes * 60_000_000)
              .otherwise(F.unix_micros(F.concat(text, F.lit("Z")).try_cast("timestamp"))))
    return F.when(text.rlike(RFC3339_PATTERN), micros_to_ntz(micros))


def created_at_from_variant(value: Column) -> Column:
    """Decode a VARIANT ``created_at`` as described in the module docstring.

    Each cast runs only in the branch of its JSON type, so text is never tried
    as a number.
    """
    kind = variant_kind(value)
    seconds = F.try_variant_get(value, "$", "double")
    from_number = micros_to_ntz(F.floor(seconds * F.lit(1_000_000)).cast("bigint"))
    return (
        F.when(kind == "STRING", text_to_utc_ntz(F.try_variant_get(value, "$", "string")))
        .when(_is_numeric(kind), F.when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), from_number))
    )


def created_at_form(value: Column, is_object: Column) -> Column:
    """How ``created_at`` is written: missing, number, z, offset, zoneless or invalid."""
    kind = variant_kind(value)
    text = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
    valid_text = text_to_utc_ntz(text).isNotNull()
    return (
        F.when(~is_object | value.isNull() | (kind == "VOID"), F.lit("missing"))
        .when(_is_numeric(kind), F.lit("number"))
        .when((kind == "STRING") & valid_text & text.endswith("Z"), F.lit("z"))
        .when((kind == "STRING") & valid_text & text.rlike(OFFSET_PATTERN), F.lit("offset"))
        .when((kind == "STRING") & valid_text, F.lit("zoneless"))
        .otherwise(F.lit("invalid"))
    )


def created_at_has_fraction(value: Column) -> Column:
    """True when ``created_at`` is valid date-time text with fractional seconds."""
    kind = variant_kind(value)
    text = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
    valid_text = text_to_utc_ntz(text).isNotNull()
    return F.coalesce(valid_text & text.rlike(FRACTION_PATTERN), F.lit(False))
