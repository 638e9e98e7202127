"""Validate and deduplicate the purchase table to one valid row per transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.predicates import all_not_null
from assayer.plans.windows import OrderedGroups, running_min
from assayer.sources.schemas import EXPIRY_COL, PURCHASE_COLUMNS

# Deduplication keeps the first row of each transaction in this sort order.
_DEDUP_ORDER = (
    "received_at",
    "load_id",
    "created_at",
    "user_id",
    "product_id",
    EXPIRY_COL,
)


def classify_purchases(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: ``missing_field``, ``unknown_product``, ``kept``, ``duplicate`` or ``time_conflict``.

    Additional rows of a kept transaction are ``duplicate`` if their ``created_at`` matches the kept row's,
    and ``time_conflict`` otherwise.
    """
    complete_purchases = purchases.filter(all_not_null(*PURCHASE_COLUMNS))
    first_record = F.col("_first")
    classified = (
        OrderedGroups.of(
            complete_purchases.join(products, "product_id", "semi"),
            ["transaction_id"],
            _DEDUP_ORDER,
        )
        .running(
            _first=running_min(
                F.struct("received_at", "load_id", "created_at")
            ).before()
        )
        .rows.withColumn(
            "outcome",
            F.when(first_record.isNull(), "kept")
            .when(first_record["created_at"] == F.col("created_at"), "duplicate")
            .otherwise("time_conflict"),
        )
    )
    return (
        purchases.filter(~all_not_null(*PURCHASE_COLUMNS))
        .withColumn("outcome", F.lit("missing_field"))
        .unionByName(
            complete_purchases.join(products, "product_id", "anti").withColumn(
                "outcome", F.lit("unknown_product")
            )
        )
        .unionByName(classified.drop("_first"))
    )


def filter_complete_purchases(df: DataFrame) -> DataFrame:
    """Select the four purchase columns and drop rows with a null in any of them. Duplicates are retained."""
    return df.select(*PURCHASE_COLUMNS).filter(all_not_null(*PURCHASE_COLUMNS))
