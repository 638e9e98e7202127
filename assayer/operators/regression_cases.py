"""Snapshot real purchase histories and their current results as regression test cases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayer.operators.cleaning import filter_complete_purchases
from assayer.operators.stacking import RowNumbering, Stacking, apply_stacking_rules
from assayer.plans.joins import salted_join
from assayer.plans.lineage import materialize
from assayer.sources.schemas import PURCHASE_COLUMNS, PURCHASE_ORDER, SUBSCRIPTION_KEY


def sample_regression_cases(df: DataFrame, cases_per_product: int = 5) -> DataFrame:
    """Sample full histories per product, returning ``case_name``, ``row_no``, the purchase columns and ``expected_ms``.

    The histories with the lowest SHA-256 hash of their case name are selected, so the sample is
    deterministic and changes little as the table grows.
    """
    purchases = filter_complete_purchases(df)
    hash_window = Window.partitionBy("product_id").orderBy(F.sha2("case_name", 256))
    sampled_keys = (
        purchases.select(*SUBSCRIPTION_KEY)
        .distinct()
        .withColumn("case_name", F.concat_ws(":", *SUBSCRIPTION_KEY))
        .withColumn("_turn", F.row_number().over(hash_window))
        .filter(F.col("_turn") <= cases_per_product)
        .drop("_turn")
    )
    histories = materialize(
        salted_join(purchases, materialize(sampled_keys), SUBSCRIPTION_KEY).distinct()
    )
    cases = apply_stacking_rules(
        histories,
        SUBSCRIPTION_KEY,
        PURCHASE_ORDER,
        {"row_no": RowNumbering(), "expected_ms": Stacking()},
    )
    return cases.select("case_name", "row_no", *PURCHASE_COLUMNS, "expected_ms")
