"""Reconcile loads and transactions between two sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.predicates import is_true
from assayer.plans.joins import salted_join
from assayer.plans.lineage import materialize

# Fields that must match between a purchase and its payment, keyed by the name of their distinct-count column.
_SHARED_FIELDS = {
    "distinct_times": "created_at",
    "distinct_users": "user_id",
    "distinct_products": "product_id",
}


def reconcile_load_counts(df: DataFrame, load_log: DataFrame) -> DataFrame:
    """Return the declared, delivered and distinct row counts of each load, with an ``outcome``."""
    delivered = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy("load_id")
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
    )
    row_count = F.col("row_count")
    declared_count = F.col("declared_rows")
    outcome = (
        F.when(F.col("_logged").isNull(), "unlogged")
        .when(row_count == 0, "empty")
        .when(declared_count.isNull(), "undeclared")
        .when(row_count < declared_count, "short")
        .when(row_count > declared_count, "surplus")
        .otherwise("ok")
    )
    return (
        load_log.select("load_id", declared_count, F.lit(True).alias("_logged"))
        .join(delivered, "load_id", "full")
        .fillna(0, ["row_count", "distinct_rows"])
        .select(
            "load_id",
            declared_count,
            row_count,
            "distinct_rows",
            outcome.alias("outcome"),
        )
    )


def reconcile_transactions(purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Return transactions that are missing from one side or do not have exactly one timestamp, user and product.

    A field's min and max show whether it has zero, one or several distinct values. This resolves nearly
    every transaction in one aggregation; exact distinct counts are computed only for the remaining few.
    """
    fields = ["transaction_id", *_SHARED_FIELDS.values()]
    combined = (
        purchases.select(*fields, F.lit(True).alias("_purchase"))
        .unionByName(payments.select(*fields, F.lit(False).alias("_purchase")))
        .filter(F.col("transaction_id").isNotNull())
    )

    def count_distinct_up_to_two(field: str) -> Column:
        return F.min(field).isNotNull().cast("bigint") + is_true(
            F.min(field) < F.max(field)
        ).cast("bigint")

    finding = (
        F.when(F.col("purchase_rows") == 0, "no_purchase")
        .when(F.col("payment_rows") == 0, "no_payment")
        .when(
            (F.least(*_SHARED_FIELDS) != 1) | (F.greatest(*_SHARED_FIELDS) != 1),
            "conflict",
        )
    )
    findings = materialize(
        combined.groupBy("transaction_id")
        .agg(
            F.count_if("_purchase").alias("purchase_rows"),
            F.count_if(~F.col("_purchase")).alias("payment_rows"),
            *(
                count_distinct_up_to_two(field).alias(name)
                for name, field in _SHARED_FIELDS.items()
            ),
        )
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
    )
    needs_exact_count = (F.greatest(*_SHARED_FIELDS) == 2) & (
        F.col("purchase_rows") + F.col("payment_rows") > 2
    )
    exact_counts = (
        salted_join(
            combined,
            findings.filter(needs_exact_count).select("transaction_id"),
            ["transaction_id"],
            "semi",
        )
        .groupBy("transaction_id")
        .agg(
            *(
                F.count_distinct(field).alias(f"_exact_{name}")
                for name, field in _SHARED_FIELDS.items()
            )
        )
    )
    distinct_counts = (
        F.coalesce(f"_exact_{name}", name).alias(name) for name in _SHARED_FIELDS
    )
    joined = findings.join(exact_counts, "transaction_id", "left")
    return joined.select(
        "transaction_id", "finding", "purchase_rows", "payment_rows", *distinct_counts
    )
