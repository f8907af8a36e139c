"""JSON payload expressions.

Payloads are parsed once into VARIANT with ``try_parse_json``: malformed text
gives NULL instead of failing the task, decimals keep all their digits, and
fields are then read by exact name with ``try_variant_get``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .timeparts import text_to_utc_timestamp


END = "end of text"
#: Valid JSON may repeat a key; the last value counts.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _with_end(text: Column) -> Column:
    """VARIANT of an array with the text's value and a mark; the mark is missing or late if more text follows.

    Turns on the session's setting for repeated keys, which has no form of its own in the expression.
    """
    SparkSession.active().conf.set(REPEATED_KEYS, "true")
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))


def _whole(pair: Column) -> Column:
    return F.when(F.try_variant_get(pair, "$[1]", "string") == END, pair)


def parse(text: Column) -> Column:
    """Payload for :func:`field` if the text is one JSON value and nothing else, NULL otherwise.

    The value stays inside its array: taking it out would build every VARIANT twice.
    """
    return _whole(_with_end(text))


def field(payload: Column, path: str, spark_type: str) -> Column:
    """The value at ``path`` of a parsed text, NULL if it is missing or of another type."""
    return F.try_variant_get(payload, path.replace("$", "$[0]", 1), spark_type)


def with_parsed(df: DataFrame, text_col: str, keep: list[str], out_col: str = "_v") -> DataFrame:
    """``keep`` columns plus the payload of ``text_col`` (see :func:`parse`), parsed exactly once per row.

    The parse is produced by a generator over a one-element array.  Predicates
    on fields of the result cannot be pushed beneath a generator, so Catalyst
    cannot copy the parse into an earlier filter (which would parse each row
    several times, and before any repartition that spreads the work).
    """
    parsed = df.select(*keep, F.inline(F.array(F.struct(_with_end(F.col(text_col)).alias("_pair")))))
    return parsed.select(*keep, _whole(F.col("_pair")).alias(out_col))


def field_text(payload: Column, path: str) -> Column:
    """A field as text: strings as they are, numbers and nested values as their JSON text."""
    return field(payload, path, "string")


def is_object(text: Column) -> Column:
    """True when the text parses as a JSON object (possibly empty)."""
    return parse(text).isNotNull() & F.json_object_keys(text).isNotNull()


def is_nonempty_object(text: Column) -> Column:
    """True when the text parses as a JSON object with at least one key."""
    return parse(text).isNotNull() & (F.coalesce(F.size(F.json_object_keys(text)), F.lit(0)) > 0)


def typed_field(payload: Column, name: str, spark_type: str) -> Column:
    """Field ``name`` read as text and cast to ``spark_type``; values that do not cast are NULL.

    Decimal text with more places than the type is rounded half up by the cast;
    timestamp text without a zone is read as UTC.
    """
    text = field_text(payload, f"$.{name}")
    kind = spark_type.lower()
    if kind == "string":
        return text
    if kind == "timestamp":
        return text_to_utc_timestamp(text)
    return F.trim(text).try_cast(spark_type)


def encode_json(columns: list[str], timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
                date_format: str = "yyyy-MM-dd") -> Column:
    """Serialise the named columns as one JSON object per row; NULL columns are omitted.

    Timestamps are written in UTC whatever the session zone.
    """
    return F.to_json(F.struct(*[F.col(c) for c in columns]),
                     {"timestampFormat": timestamp_format, "dateFormat": date_format,
                      "timeZone": "UTC", "ignoreNullFields": "true"})
