"""Strict JSON parsing and lossless JSON serialization."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TYPE_MISMATCH_FIELD = "_misfit"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
# 2024-05-06T07:08:09Z
ISO_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}T{_TIME_PATTERN}Z"
# 2024-05-06 07:08:09, with or without " UTC"
SQL_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN} {_TIME_PATTERN}(?: UTC)?"


def truncate_long_numbers(text: Column) -> Column:
    """Truncate digit sequences to 40 digits, because one very long number makes Spark reject the whole document.

    JSON validity is unaffected, and a value that was too long for an id or a timestamp remains too long.
    """
    return F.regexp_replace(text, r"(\d{40})\d+", "$1")


def is_json_document(text: Column, prefix: str) -> Column:
    """Check that ``text`` is exactly one standard JSON value starting with ``prefix``, ignoring whitespace.

    Spark's parsers ignore anything after the first value. To detect trailing content, the text is wrapped in an
    array and followed by a sentinel (its own hash, which it cannot predict) that must parse as the second element.
    """
    sentinel = F.xxhash64(text).cast("string")
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    has_prefix = F.ltrim(text, F.lit(" \t\r\n")).startswith(prefix)
    return F.coalesce(
        has_prefix & (F.slice(elements, 2, 2) == F.array(sentinel)), F.lit(False)
    )


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse a JSON object into a struct of ``fields`` plus ``_misfit``, which is non-null on a type mismatch."""
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": TYPE_MISMATCH_FIELD}
    return F.from_json(text, f"{fields}, {TYPE_MISMATCH_FIELD} string", options)


def is_missing_or_null(value: Column) -> Column:
    """Check whether a variant field is missing or an explicit JSON null."""
    return value.isNull() | F.is_variant_null(value)


def strict_variant_cast(value: Column, sql_type: str) -> Column:
    """Cast a variant to ``sql_type`` without coercion, or return null: ``"7"`` and ``7.0`` are not BIGINTs."""
    return F.when(F.schema_of_variant(value) == sql_type, value.try_cast(sql_type))


def parse_utc_timestamp(text: Column, *patterns: str) -> Column:
    """Parse ``text`` as a UTC timestamp; return null unless it is valid and matches one of the regex ``patterns``."""
    text_with_zone = F.when(text.endswith("Z") | text.endswith("UTC"), text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    return F.when(
        text.rlike(rf"\A(?:{'|'.join(patterns)})\z"),
        text_with_zone.try_cast("timestamp"),
    )


def to_report_json(value: Column, schema: StructType) -> Column:
    """Serialize a struct to JSON, keeping null fields but writing null top-level arrays as ``[]``.

    Timestamps at any depth use ISO 8601 in UTC, with the shortest lossless fraction of 0, 3 or 6 digits. They are
    first written with six digits and a unique marker, which is then used to find and strip the trailing zeros.
    """
    for field in schema:
        if isinstance(field.dataType, ArrayType):
            value = value.withField(
                field.name, F.coalesce(value[field.name], F.array())
            )
    marker = f"~{uuid.uuid4().hex}"
    timestamp_format = f"yyyy-MM-dd'T'HH:mm:ss.SSSSSS'{marker}'"
    text = F.to_json(
        value,
        {
            "ignoreNullFields": "false",
            "timeZone": "UTC",
            "timestampFormat": timestamp_format,
        },
    )
    for trailing_zeros in (".000000", "000", ""):
        text = F.replace(text, F.lit(trailing_zeros + marker), F.lit("Z"))
    return text
