"""Test a stacking function registered in the catalog, rather than the library's own implementation of the rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayer.functions.names import quote_table_name
from assayer.operators.case_suites import case_test_id
from assayer.operators.cases import values_differ
from assayer.operators.nesting import nest_rows
from assayer.sources.schemas import CASE, EXPIRY_COL

# Element schema of the function's input and output arrays. The function must pass ``expected`` through unchanged.
CASE_ELEMENT_SCHEMA = f"""user_id bigint, product bigint, {EXPIRY_COL} timestamp, transaction_id bigint, created_at timestamp,
                   expected timestamp"""


def check_installed_function(case_rows: DataFrame, name: str) -> DataFrame:
    """Call the catalog function ``name`` on each test case and return one result row per case.

    Both the expiry and ``expected`` are read from the returned array; a null on either side passes. Each case is
    passed as a single argument, so it must fit in one array value.
    """
    return check_packed_cases(pack_cases(case_rows), name)


def pack_cases(case_rows: DataFrame) -> DataFrame:
    """Return one row per test case, with the function's input array in ``items``."""
    fields = StructType.fromDDL(CASE_ELEMENT_SCHEMA).names
    return nest_rows(
        case_rows.withColumnRenamed("product_id", "product"),
        CASE,
        ["row_id"],
        fields,
        out="items",
    )


def check_packed_cases(cases: DataFrame, name: str) -> DataFrame:
    """Like ``check_installed_function``, but takes ``pack_cases`` output so it can be reused across function versions."""
    output_df = cases.selectExpr(*CASE, f"{quote_table_name(name)}(items) AS returned")
    mismatches = F.filter(
        "returned",
        lambda row: values_differ(row[EXPIRY_COL], row["expected"], null_safe=False),
    )
    violations = F.coalesce(F.array_size(mismatches), F.lit(0)).cast("bigint")
    return output_df.select(
        "suite_id",
        case_test_id().alias("test_id"),
        (violations > 0).alias("isFailed"),
        F.coalesce(F.array_size("returned"), F.lit(0))
        .cast("bigint")
        .alias("row_count"),
        violations.alias("violations"),
        F.unix_millis(F.array_max(F.col("returned")[EXPIRY_COL])).alias(
            "last_expire_ms"
        ),
    )
