"""Format verdicts as text lines and JSON reports, and parse JSON reports back into rows."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.json_text import (
    ISO_TIMESTAMP_PATTERN,
    TYPE_MISMATCH_FIELD,
    is_missing_or_null,
    is_json_document,
    parse_json_object,
    parse_utc_timestamp,
    to_report_json,
    strict_variant_cast,
)
from assayer.functions.predicates import any_of, is_true
from assayer.plans.lineage import with_column_evaluated_once
from assayer.sources.schemas import EXPIRY_COL

_DETAIL_TIMESTAMP_FIELDS = ("created_at", EXPIRY_COL, "expected")

# Raw report schema. Timestamps are read as strings and test_id as a variant, so both can be validated strictly.
_REPORT_SCHEMA = """tests array<struct<
    test_id: variant,
    isFailed: boolean,
    info: array<struct<transaction_id: bigint, created_at: string, expire_time_after_purchase: string,
                       expected: string, isFailed: boolean>>>>"""


def verdict_lines(verdicts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Format each verdict as a line in ``Test_results``: its ``test_id`` followed directly by "passed" or "failed"."""
    status = F.when(~F.col("isFailed"), "passed").otherwise("failed")
    return verdicts.select(*keep, F.concat("test_id", status).alias("Test_results"))


def report_json(
    results: DataFrame, by: Sequence[str] = (), serialized: str | None = None
) -> DataFrame:
    """Serialize a suite's results as one JSON array in column ``data``; with ``by``, one array per suite.

    Objects are sorted by their JSON text, so the output is deterministic. ``serialized`` names an array column of
    pre-serialized JSON strings. It becomes the last field, so a long array only needs to be concatenated here.
    """
    schema = results.drop(*by, *filter(None, [serialized])).schema
    object_json = to_report_json(F.struct(*schema.names), schema)
    if serialized:
        unclosed_json = F.regexp_replace(object_json, r"\}\z", "")
        object_json = F.concat(
            unclosed_json,
            F.lit(f",{json.dumps(serialized)}:["),
            F.concat_ws(",", serialized),
            F.lit("]}"),
        )
    objects = results.select(*by, object_json.alias("_object"))
    array_body = F.array_join(F.sort_array(F.collect_list("_object")), ",")
    return objects.groupBy(*by).agg(
        F.concat(F.lit("["), array_body, F.lit("]")).alias("data")
    )


def parse_reports(reports: DataFrame, json_col: str) -> DataFrame:
    """Parse each JSON report into a typed ``tests`` column, which is null if the report is invalid."""
    document = F.col(json_col)
    wrapped = F.concat(F.lit('{"tests":'), document, F.lit("}"))
    raw_report = F.when(
        is_json_document(document, "["), parse_json_object(wrapped, _REPORT_SCHEMA)
    )
    parsed = with_column_evaluated_once(reports, "_read", raw_report).withColumn(
        "tests", F.transform("_read.tests", _cast_test)
    )
    is_lossless = ~F.array_contains(
        F.zip_with("_read.tests", "tests", _is_lossless_cast), False
    )
    is_valid = F.col("_read")[TYPE_MISMATCH_FIELD].isNull() & is_lossless
    return parsed.withColumn("tests", F.when(is_valid, F.col("tests"))).drop("_read")


def report_rows(parsed: DataFrame, key: str) -> DataFrame:
    """Flatten the output of ``parse_reports`` to one row per detail, with 1-based ``test_no`` and ``detail_no``.

    A test without details produces one row with ``detail_no`` 0. An invalid report produces one row with both set to 0.
    """

    def to_one_based(index_col: str) -> Column:
        return F.coalesce(F.col(index_col) + 1, F.lit(0)).cast("bigint")

    readable = F.col("tests").isNotNull().alias("readable")
    return (
        parsed.select(
            key, readable, F.posexplode_outer("tests").alias("_test_index", "_test")
        )
        .filter(F.col("_test_index").isNotNull() | ~F.col("readable"))
        .select(
            key,
            "readable",
            "_test_index",
            "_test.test_id",
            "_test.isFailed",
            F.posexplode_outer("_test.info").alias("_detail_index", "_detail"),
        )
        .select(
            key,
            to_one_based("_test_index").alias("test_no"),
            to_one_based("_detail_index").alias("detail_no"),
            "readable",
            "test_id",
            "isFailed",
            *(
                f"_detail.{field}"
                for field in ("transaction_id", *_DETAIL_TIMESTAMP_FIELDS)
            ),
            F.col("_detail.isFailed").alias("row_failed"),
        )
    )


def _is_lossless_cast(given: Column, typed: Column) -> Column:
    """Return whether a test and its details are JSON objects and all of their non-null values were cast successfully."""

    def is_invalid_detail(raw_detail: Column, typed_detail: Column) -> Column:
        cast_failures = (
            raw_detail[field].isNotNull() & typed_detail[field].isNull()
            for field in _DETAIL_TIMESTAMP_FIELDS
        )
        return any_of(raw_detail.isNull(), *cast_failures)

    has_valid_test_id = (
        is_missing_or_null(given["test_id"]) | typed["test_id"].isNotNull()
    )
    has_invalid_detail = F.array_contains(
        F.zip_with(given["info"], typed["info"], is_invalid_detail), True
    )
    return given.isNotNull() & has_valid_test_id & ~is_true(has_invalid_detail)


def _cast_test(test: Column) -> Column:
    def cast_detail(detail: Column) -> Column:
        timestamps = (
            parse_utc_timestamp(detail[field], ISO_TIMESTAMP_PATTERN).alias(field)
            for field in _DETAIL_TIMESTAMP_FIELDS
        )
        return F.struct(
            detail["transaction_id"].alias("transaction_id"),
            *timestamps,
            detail["isFailed"].alias("isFailed"),
        )

    return F.struct(
        strict_variant_cast(test["test_id"], "STRING").alias("test_id"),
        test["isFailed"].alias("isFailed"),
        F.transform(test["info"], cast_detail).alias("info"),
    )
