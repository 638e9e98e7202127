"""Expiry stacking as a single SQL query, with helpers that convert tables to its input schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.plans.windows import SLICE_COL, OrderedGroups
from assayer.sources.schemas import CASE, EXPIRY_COL, PURCHASE_ORDER, SUBSCRIPTION_KEY

# Uses the same formula as ``operators.stacking``; 2592000000 ms is 30 days. Each slice of a chain is sorted in its own
# task and carries over the purchase count and maximum origin from earlier slices. The number of hot (skewed) chains is
# below ``MAX_SLICES``, which bounds the broadcast size.
STACKING_TEMPLATE = """
WITH numbered AS (
    SELECT *, count(created_at) OVER (PARTITION BY chain, slice ORDER BY place ROWS UNBOUNDED PRECEDING) AS bought
    FROM IDENTIFIER(:input)
),
within_slices AS (
    SELECT *,
           max(unix_millis(created_at) - (bought - 1) * 2592000000)
               OVER (PARTITION BY chain, slice ORDER BY bought ROWS UNBOUNDED PRECEDING) AS origin
    FROM numbered
),
hot_chains AS (
    SELECT DISTINCT chain FROM IDENTIFIER(:input) WHERE slice > 0
),
slices AS (
    SELECT /*+ BROADCAST(hot_chains) */ chain, slice, max(origin) AS origin,
           sum(count(created_at)) OVER (PARTITION BY chain ORDER BY slice) - count(created_at) AS bought_before
    FROM within_slices LEFT SEMI JOIN hot_chains USING (chain)
    GROUP BY chain, slice
),
carried AS (
    SELECT chain, slice, bought_before,
           max(origin - bought_before * 2592000000)
               OVER (PARTITION BY chain ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS origin_before
    FROM slices
)
SELECT chain, place, created_at,
       if(created_at IS NULL, NULL, greatest(origin, origin_before + bought_before * 2592000000) + bought * 2592000000)
           AS expire_ms,
       unix_micros(expected) * 0.001 AS expected_ms
FROM within_slices LEFT JOIN carried USING (chain, slice)
"""

# The same query, with redelivered purchases deduplicated first. Duplicates may span several slices.
DEDUPLICATED_STACKING_TEMPLATE = f"""
WITH once AS (SELECT chain, min(slice) AS slice, place, created_at, expected FROM IDENTIFIER(:input) GROUP BY ALL)
SELECT * FROM ({STACKING_TEMPLATE.replace("IDENTIFIER(:input)", "once")})
"""


def to_chains(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], expected: str
) -> DataFrame:
    """Project purchases to ``chain``, ``slice``, ``place``, ``created_at`` and ``expected``, slicing skewed chains."""
    projected_df = df.select(
        *dict.fromkeys([*partition_by, *order_by, "created_at", expected])
    )
    return OrderedGroups.of(projected_df, partition_by, order_by).sliced.select(
        F.struct(*partition_by).alias("chain"),
        F.col(SLICE_COL).alias("slice"),
        F.struct(*order_by).alias("place"),
        "created_at",
        F.col(expected).alias("expected"),
    )


def build_case_chains(case_rows: DataFrame) -> DataFrame:
    """Build one chain per test case, ordered by ``row_id``."""
    return to_chains(case_rows, CASE, ["row_id"], "expected")


def build_history_chains(histories: DataFrame) -> DataFrame:
    """Build one chain per history from its non-null purchases in array order, using stored expiries as ``expected``."""
    exploded_df = histories.select(
        "history_id", F.posexplode("purchases").alias("position", "element")
    ).dropna()
    return to_chains(
        exploded_df.select("history_id", "position", "element.*"),
        ["history_id"],
        ["position"],
        EXPIRY_COL,
    )


def build_subscription_chains(purchases: DataFrame) -> DataFrame:
    """Build one chain per subscription in chronological order, using stored expiries as ``expected``."""
    return to_chains(
        purchases, SUBSCRIPTION_KEY, [*PURCHASE_ORDER, EXPIRY_COL], EXPIRY_COL
    )
