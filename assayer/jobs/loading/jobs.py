"""Jobs that build purchase tables with built-in data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.predicates import has_pay_status, is_true
from assayer.operators import checks, merging
from assayer.operators.cleaning import classify_purchases, filter_complete_purchases
from assayer.operators.guarded_writes import write_guarded
from assayer.operators.ingest import ingest_lines
from assayer.operators.release import release_if_passing
from assayer.operators.stacking import stack_expiry
from assayer.plans.lineage import materialize, split_by_condition
from assayer.plans.sizing import spread
from assayer.sources.files import stores_its_result
from assayer.sources.results import ResultTable, resolve_output_folder
from assayer.sources.schemas import PURCHASE_ORDER, SUBSCRIPTION_KEY
from assayer.sources.tables import read_table

NOT_EMPTY_LABEL = "The table has at least one row: "


@stores_its_result
def tested_table_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a new purchase table from the captured payments and publish it only if every test passes.

    Overwrites ``release_verdicts`` with the test results. If any test fails, ``released_purchases`` is left unchanged.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    captured = filter_complete_purchases(
        read_table(spark, data_dir, "payment_transaction").filter(
            has_pay_status("captured")
        )
    )
    stacked = stack_expiry(
        materialize(captured.distinct()), SUBSCRIPTION_KEY, PURCHASE_ORDER
    )

    def run_checks(candidate: DataFrame) -> DataFrame:
        check_results = checks.screen_ids_against_times(candidate)
        return checks.unpivot_screening_results(
            check_results, first={NOT_EMPTY_LABEL: F.col("row_count") == 0}
        )

    release = release_if_passing(
        stacked.select("transaction_id", *SUBSCRIPTION_KEY, "created_at", "expire_ms"),
        run_checks,
        table=ResultTable(spark, f"{output_dir}/released_purchases"),
        verdicts=ResultTable(spark, f"{output_dir}/release_verdicts"),
    )
    return release.candidate.withColumn("published", F.lit(release.published))


@stores_its_result
def guarded_payment_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the captured payments, validate their row count and content in the same scan, and return the verdicts.

    Overwrites ``captured_payments``, unless the input is empty or any payment fails validation.
    """
    captured = read_table(spark, data_dir, "payment_transaction").filter(
        has_pay_status("captured")
    )
    conditions = {
        "no amount is negative": ~is_true(F.col("amount_cents") < 0),
        "every payment can be traced": F.coalesce(
            "transaction_id", "user_id"
        ).isNotNull(),
    }
    table = ResultTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/captured_payments"
    )
    return write_guarded(captured, table, conditions=conditions).verdicts(spark)


@stores_its_result
def ingest_purchase_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the resellers' raw JSON lines into the purchase schema and quarantine the lines that do not conform.

    Appends to ``feed_purchases`` and ``feed_quarantine``. Reruns are idempotent: no line is loaded twice.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    lines = spread(read_table(spark, data_dir, "purchase_feed"), "line_id")
    return ingest_lines(
        lines, f"{output_dir}/feed_purchases", f"{output_dir}/feed_quarantine"
    )


@stores_its_result
def quarantine_bad_purchases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep one valid purchase row per transaction and quarantine the rest with a rejection reason.

    Overwrites ``clean_purchases`` and ``quarantined_purchases``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    clean_table = ResultTable(spark, f"{output_dir}/clean_purchases")
    quarantine_table = ResultTable(spark, f"{output_dir}/quarantined_purchases")
    purchases = read_table(spark, data_dir, "purchase_summary")
    classified = classify_purchases(
        purchases, read_table(spark, data_dir, "subscription_products")
    )
    valid_df, rejected_df = split_by_condition(classified, F.col("outcome") == "kept")
    clean_table.replace(valid_df.drop("outcome"))
    quarantine_table.replace(rejected_df)
    return (
        clean_table.read()
        .withColumn("outcome", F.lit("kept"))
        .unionByName(quarantine_table.read())
    )


@stores_its_result
def incremental_expiry_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new loads into a stacked purchase table, recomputing subsequent expiries for late-arriving purchases.

    Maintains ``current_purchases`` by merging every load that is new or has changed since the previous run.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/current_purchases"
    table = ResultTable(spark, path, merging.STACKED_PURCHASES_SCHEMA)
    merging.merge_new_loads(read_table(spark, data_dir, "purchase_summary"), table)
    return table.read().drop("received_at")


@stores_its_result
def merge_history_purchases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing purchases and fields by merging the store's purchase history into the purchase table.

    Rebuilds ``restored_purchases`` with one row per transaction.
    """
    target = merging.deduplicate_transactions(
        read_table(spark, data_dir, "purchase_summary")
    )
    table = ResultTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/restored_purchases"
    )
    table.replace(target.withColumn("outcome", F.lit("unchanged")))
    merging.backfill_from_source(
        merging.get_latest_history_purchases(
            read_table(spark, data_dir, "purchase_history")
        ),
        table,
    )
    return table.read()
