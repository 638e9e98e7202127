"""Jobs that operate on purchase histories stored as arrays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.lists import final_expiry_ms, register_stack_function
from assayer.functions.times import to_utc_month
from assayer.operators.cases import stack_cases
from assayer.operators.checks import summarize_array_order
from assayer.operators.nesting import nest_rows, unnest_rows
from assayer.plans.sizing import spread
from assayer.sources.schemas import CASE, EXPIRY_COL, PURCHASE_ORDER
from assayer.sources.tables import qualify_library_name, read_table

STACK_FUNCTION = "stack_purchases"


def nest_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each subscription's purchases into one time-ordered array per UTC month."""
    purchases = read_table(spark, data_dir, "purchase_summary").withColumnRenamed(
        "product_id", "product"
    )
    group_keys = ["user_id", "product", "month_start"]
    nested = _nest_purchase_lists(
        purchases.withColumn("month_start", to_utc_month("created_at")), group_keys
    )
    return nested.select(
        *group_keys,
        F.size("purchases").cast("bigint").alias("purchase_count"),
        "purchases",
    )


def nest_purchase_pages(
    spark: SparkSession, data_dir: str, page_size: int = 1_000
) -> DataFrame:
    """Paginate each subscription's full history into arrays of bounded size, safe even for very large accounts."""
    return _nest_purchase_lists(
        read_table(spark, data_dir, "purchase_summary"),
        ["user_id", "product_id"],
        page_size,
    )


def unnest_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored purchase arrays into rows, preserving element positions and empty histories."""
    return unnest_rows(_read_histories(spark, data_dir), "purchases", outer=True)


def history_sorted_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each purchase array is sorted by time, which array stacking assumes."""
    return summarize_array_order(
        _read_histories(spark, data_dir), "purchases", "created_at"
    )


def history_order_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error in each history's final expiry when its array is stacked without being sorted first."""
    start_times = F.col("starts")
    return (
        _read_histories(spark, data_dir)
        .select("history_id", F.array_compact("purchases.created_at").alias("starts"))
        .withColumns(
            {
                "given_ms": final_expiry_ms(start_times),
                "sorted_ms": final_expiry_ms(F.sort_array(start_times)),
            }
        )
        .select(
            "history_id",
            F.coalesce(F.array_size(start_times), F.lit(0))
            .cast("bigint")
            .alias("timed_elements"),
            F.timestamp_millis("given_ms").alias("given_expiry"),
            F.timestamp_millis("sorted_ms").alias("sorted_expiry"),
            (F.col("given_ms") - F.col("sorted_ms")).alias("excess_ms"),
        )
    )


def stack_before_and_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each test case into an array and return it before and after stacking, side by side."""
    case_rows = read_table(spark, data_dir, "test_case_rows").withColumnRenamed(
        "product_id", "product"
    )
    fields = ["user_id", "product", EXPIRY_COL, "transaction_id", "created_at"]
    stacked = stack_cases(
        case_rows.select(*CASE, "row_id", *fields).withColumn(
            "_given", F.col(EXPIRY_COL)
        )
    )
    cases = nest_rows(stacked, CASE, ["row_id"], [*fields, "_given"])
    return cases.select(
        *CASE,
        F.transform(
            "rows",
            lambda row: row.withField(EXPIRY_COL, row["_given"]).dropFields("_given"),
        ).alias("original"),
        F.transform("rows", lambda row: row.dropFields("_given")).alias("processed"),
    )


def stored_stack_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register stacking as an array-to-array SQL function and apply it to the stored purchase arrays.

    The function is registered in the session as ``stack_purchases`` and in the catalog as ``assayer.stack_purchases``.
    """
    histories = spread(_read_histories(spark, data_dir), "history_id")
    element_type = histories.schema["purchases"].dataType.elementType
    register_stack_function(spark, STACK_FUNCTION, element_type)
    qualified_name = qualify_library_name(spark, STACK_FUNCTION)
    register_stack_function(spark, qualified_name, element_type, persistent=True)
    return spark.sql(
        f"SELECT history_id, {qualified_name}(purchases) AS processed FROM {{histories}}",
        histories=histories,
    )


def _read_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_history").select(
        "history_id", "purchases"
    )


def _nest_purchase_lists(
    purchases: DataFrame, by: list[str], page_size: int | None = None
) -> DataFrame:
    fields = ["transaction_id", "created_at", EXPIRY_COL]
    return nest_rows(
        purchases.select(*by, *fields),
        by,
        [*PURCHASE_ORDER, EXPIRY_COL],
        fields,
        "purchases",
        page_size,
    )
