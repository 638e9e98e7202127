"""Serialize JSON reports of any size as numbered text parts.

Each verdict and detail row becomes a separate fragment. A fragment's leading delimiter depends only on the previous
fragment, which a sliced window provides, so no task has to hold a whole suite or even all the details of one test.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.json_text import to_report_json
from assayer.functions.times import floor_div
from assayer.plans.lineage import materialize
from assayer.plans.windows import OrderedGroups, running_count, running_max

FRAGMENTS_PER_PART = 1_000


def report_parts(
    verdicts: DataFrame,
    details: DataFrame,
    test: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
    details_field: str = "info",
    fragments_per_part: int = FRAGMENTS_PER_PART,
) -> DataFrame:
    """Build the ``report_json`` document as rows of 1-based ``part_no`` and ``text``; with ``by``, one per suite.

    The ``test`` columns identify and order the verdicts within a suite. Each row of ``details`` references its verdict
    by the same columns and is sorted by ``order_by``. All other columns are serialized.
    """
    if fragments_per_part < 1:
        raise ValueError("fragments_per_part must be positive")

    def serialize(df: DataFrame, *excluded_columns: str) -> Column:
        schema = df.drop(*by, *test, *excluded_columns).schema
        return to_report_json(F.struct(*schema.names), schema)

    header_json = F.concat(
        F.regexp_replace(serialize(verdicts), r"\}\z", ""),
        F.lit(f",{json.dumps(details_field)}:["),
    )
    headers = verdicts.select(
        *by, *test, F.lit(False).alias("_is_detail"), header_json.alias("_text")
    )
    detail_json = serialize(details, *order_by)
    detail_rows = details.select(
        *by,
        *test,
        *order_by,
        F.lit(True).alias("_is_detail"),
        detail_json.alias("_text"),
    )
    footers = verdicts.groupBy(*by).agg(F.lit(True).alias("_is_end"))
    fragments = materialize(
        headers.unionByName(detail_rows, allowMissingColumns=True).unionByName(
            footers, allowMissingColumns=True
        )
    )
    numbered = OrderedGroups.of(
        fragments, by, ["_is_end", *test, "_is_detail", *order_by]
    ).running(
        _position=running_count(F.lit(1)).before(),
        _previous=running_max(F.struct(*test, "_is_detail")).before(),
    )
    is_first = F.col("_position") == 0
    delimiter = (
        F.when(F.col("_is_end"), F.when(is_first, "[]").otherwise("]}]"))
        .when(F.col("_is_detail"), F.when(F.col("_previous._is_detail"), ","))
        .otherwise(F.when(is_first, "[").otherwise("]},"))
    )
    sorted_fragments = F.sort_array(
        F.collect_list(
            F.struct("_position", F.concat_ws("", delimiter, "_text").alias("text"))
        )
    )
    part_no = (floor_div(F.col("_position"), fragments_per_part) + 1).alias("part_no")
    return numbered.rows.groupBy(*by, part_no).agg(
        F.array_join(sorted_fragments["text"], "").alias("text")
    )


def write_report_text(parts: DataFrame, path: str) -> None:
    """Write ``report_parts`` to a new directory of text files that form the documents when concatenated in name order.

    Each part is followed by a newline, which is valid JSON whitespace at every part boundary.
    """
    parts.orderBy(*parts.drop("text").columns).select("text").write.text(path)
