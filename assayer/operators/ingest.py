"""Ingest raw JSON purchase lines and quarantine those that do not match the purchase schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.json_text import (
    ISO_TIMESTAMP_PATTERN,
    TYPE_MISMATCH_FIELD,
    SQL_TIMESTAMP_PATTERN,
    is_missing_or_null,
    is_json_document,
    parse_json_object,
    parse_utc_timestamp,
    truncate_long_numbers,
    strict_variant_cast,
)
from assayer.functions.predicates import all_not_null, any_of
from assayer.plans.lineage import split_by_condition, with_column_evaluated_once
from assayer.sources.results import ResultTable
from assayer.sources.schemas import EXPIRY_COL, PURCHASE_COLUMNS

ACCEPTED_LINES_SCHEMA = """line_id bigint, file_name string, user_id bigint, product_id bigint,
                    expire_time_after_purchase timestamp, transaction_id bigint, created_at timestamp"""
REJECTED_LINES_SCHEMA = (
    "line_id bigint, file_name string, outcome string, raw_text string"
)

_PURCHASE_FIELDS = ("user_id", "product_id", EXPIRY_COL, "transaction_id", "created_at")
_ID_FIELDS = ("user_id", "product_id", "transaction_id")
_TIMESTAMP_FIELDS = ("created_at", EXPIRY_COL)


def parse_purchase_lines(lines: DataFrame, text_col: str = "raw_text") -> DataFrame:
    """Parse each line, adding an ``outcome`` and the five purchase columns, which are null unless it is ``ok``.

    The outcome is the first match among ``malformed`` (not exactly one JSON object), ``missing`` (a required
    field is absent or null), ``bad_type`` (an ID is not a 64-bit integer, or a timestamp is invalid) and ``ok``.
    """
    json_schema = ", ".join(
        [
            *(f"{name} variant" for name in _ID_FIELDS),
            *(f"{name} string" for name in _TIMESTAMP_FIELDS),
        ]
    )
    raw_fields = F.col("_given")
    document = F.col("_document")
    truncated_df = with_column_evaluated_once(
        lines, "_document", truncate_long_numbers(F.col(text_col))
    )
    parsed_df = truncated_df.withColumn(
        "_given",
        F.when(
            is_json_document(document, "{"), parse_json_object(document, json_schema)
        ),
    )
    typed_df = parsed_df.withColumns(
        {name: strict_variant_cast(raw_fields[name], "BIGINT") for name in _ID_FIELDS}
        | {
            name: parse_utc_timestamp(
                raw_fields[name], ISO_TIMESTAMP_PATTERN, SQL_TIMESTAMP_PATTERN
            )
            for name in _TIMESTAMP_FIELDS
        }
    )
    # A value that cannot be parsed as a variant appears to be missing, so re-parse those lines with all fields as strings.
    string_fields = parse_json_object(
        document, ", ".join(f"{name} string" for name in PURCHASE_COLUMNS)
    )
    has_missing_field = F.when(
        raw_fields[TYPE_MISMATCH_FIELD].isNull(),
        any_of(
            raw_fields["created_at"].isNull(),
            *(is_missing_or_null(raw_fields[name]) for name in _ID_FIELDS),
        ),
    ).otherwise(any_of(*(string_fields[name].isNull() for name in PURCHASE_COLUMNS)))
    outcome = (
        F.when(raw_fields.isNull(), "malformed")
        .when(has_missing_field, "missing")
        .when(
            ~all_not_null(*PURCHASE_COLUMNS)
            | (raw_fields[EXPIRY_COL].isNotNull() & F.col(EXPIRY_COL).isNull()),
            "bad_type",
        )
        .otherwise("ok")
    )
    purchase_cols = (
        F.when(F.col("outcome") == "ok", F.col(name)).alias(name)
        for name in _PURCHASE_FIELDS
    )
    return typed_df.withColumn("outcome", outcome).select(
        *lines.columns, "outcome", *purchase_cols
    )


def ingest_lines(
    lines: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Append new lines to the accepted or quarantine table, and return all stored lines with their outcome."""
    accepted_table = ResultTable(
        lines.sparkSession, accepted_path, ACCEPTED_LINES_SCHEMA
    )
    quarantine_table = ResultTable(
        lines.sparkSession, quarantine_path, REJECTED_LINES_SCHEMA
    )
    for table in (accepted_table, quarantine_table):
        if table.exists():
            lines = lines.join(table.read(), "line_id", "anti")
    is_valid = F.col("outcome") == "ok"
    parsed_df = parse_purchase_lines(lines).withColumn(
        "raw_text", F.when(~is_valid, F.col("raw_text"))
    )
    valid_df, rejected_df = split_by_condition(parsed_df, is_valid)
    accepted_table.append(valid_df.select(*accepted_table.schema.names))
    quarantine_table.append(rejected_df.select(*quarantine_table.schema.names))
    stored_df = (
        accepted_table.read()
        .withColumn("outcome", F.lit("ok"))
        .unionByName(quarantine_table.read(), allowMissingColumns=True)
    )
    return stored_df.select("line_id", "file_name", "outcome", *_PURCHASE_FIELDS)
