"""Run data quality checks defined as rows in a configuration table."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from assayer.functions.names import quoted
from assayer.operators import checks
from assayer.operators.suites import run_suite

GROUP_VERDICT_SCHEMA = "rule_id bigint, test_id string, isFailed boolean, violations bigint, is_error boolean, message string"

# Number of column arguments (``column_a``, ``column_b``) required by each check kind.
_REQUIRED_COLUMN_COUNTS = {
    "parity": 2,
    "dependency": 2,
    "unique": 1,
    "order": 2,
    "min_rows": 0,
}
_RULE_CONFIG_COLUMNS = (
    "check_kind",
    "target_table",
    "column_a",
    "column_b",
    "min_rows",
)


def run_rules(
    rules_df: DataFrame, tables: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Return one verdict per rule. A rule that cannot run produces an error row without affecting the others.

    ``tables`` maps the table names available to rules to loader functions. Rules with identical configs are
    evaluated once. Only the distinct configs are collected to the driver, to build each check's plan.
    """
    keyed_df = rules_df.withColumn("_check", F.to_json(F.struct(*_RULE_CONFIG_COLUMNS)))
    distinct_configs = (
        row["_check"] for row in keyed_df.select("_check").distinct().toLocalIterator()
    )
    tests = {
        config_json: partial(configured_check, tables, **json.loads(config_json))
        for config_json in distinct_configs
    }
    results_df = run_suite(
        rules_df.sparkSession, tests, on_error="capture"
    ).withColumnRenamed("test_id", "_check")
    return keyed_df.join(results_df, "_check").select(
        "rule_id", "test_id", "isFailed", "violations", "is_error", "message"
    )


def configured_check(
    tables: Mapping[str, Callable[[], DataFrame]],
    check_kind: str | None = None,
    target_table: str | None = None,
    column_a: str | None = None,
    column_b: str | None = None,
    min_rows: int | None = None,
) -> DataFrame:
    """Return the verdict for one rule.

    Names must match exactly. Raises ``ValueError`` for an unknown table, check kind or column.
    """
    if target_table not in tables:
        raise ValueError(f"unknown table {target_table!r}")
    df = tables[target_table]()
    match _validate_rule_config(df, target_table, check_kind, column_a, column_b):
        case "parity", a, b:
            return checks.check_distinct_parity(df, a, b)
        case "dependency", a, b:
            return checks.check_dependency(df, [a], b)
        case "unique", a:
            return checks.check_unique(df, [a])
        case "order", a, b:
            return checks.check_rank_agreement(df, a, b)
    return checks.check_min_rows(df, 1 if min_rows is None else min_rows)


def run_rules_by_group(
    rules_df: DataFrame, table_name: str, df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Run a table's rules on each group independently and return one verdict per group and rule.

    ``groups_df`` contains the distinct group keys of ``df``, plus any expected keys that have no rows. ``group_passed``
    is true if no rule found a violation in the group; rules that cannot run do not count as violations. Only this
    table's rules are collected to the driver, and rules with identical configs are evaluated once.
    """
    by, metric_cols = groups_df.columns, {}

    def build_verdict(rule: Row) -> Column:
        try:
            config = _validate_rule_config(
                df, table_name, rule["check_kind"], rule["column_a"], rule["column_b"]
            )
            violations, message = (
                F.col(metric_cols.setdefault(config, f"_figure_{len(metric_cols)}")),
                None,
            )
        except ValueError as error:
            violations, message = F.lit(None), str(error)
        if rule["check_kind"] == "min_rows":
            min_rows = 1 if rule["min_rows"] is None else rule["min_rows"]
            violations = F.when(violations < min_rows, min_rows - violations).otherwise(
                0
            )
        fields = (
            rule["rule_id"],
            rule["test_id"],
            ~violations.eqNullSafe(0),
            violations,
            message is not None,
            message,
        )
        return F.struct(*map(F.lit, fields)).cast(f"struct<{GROUP_VERDICT_SCHEMA}>")

    verdicts = F.array(
        *map(
            build_verdict,
            rules_df.filter(F.col("target_table") == table_name).collect(),
        )
    )
    metrics_df = groups_df
    for config, name in metric_cols.items():
        metrics_df = metrics_df.unionByName(
            _compute_group_metric(df, by, *config).toDF(*by, name),
            allowMissingColumns=True,
        )
    agg_exprs = (
        F.coalesce(F.max(name), F.lit(0)).alias(name) for name in metric_cols.values()
    )
    return (
        (metrics_df.groupBy(*by).agg(*agg_exprs) if metric_cols else groups_df)
        .select(
            *by,
            verdicts.cast(f"array<struct<{GROUP_VERDICT_SCHEMA}>>").alias("_verdicts"),
        )
        .withColumn(
            "group_passed",
            F.coalesce(F.array_max("_verdicts.violations"), F.lit(0)) == 0,
        )
        .select(*by, F.inline("_verdicts"), "group_passed")
    )


def _validate_rule_config(
    df: DataFrame, table_name: str, kind: str | None, *columns: str | None
) -> tuple[str, ...]:
    """Return the check kind followed by its required columns. Raises ``ValueError`` if any of them is unknown."""
    if kind not in _REQUIRED_COLUMN_COUNTS:
        raise ValueError(f"unknown kind of check {kind!r}")
    for name in columns[: _REQUIRED_COLUMN_COUNTS[kind]]:
        if name not in df.columns:
            raise ValueError(
                f"the {kind} check needs a column of {table_name}, but got {name!r}"
            )
    return kind, *columns[: _REQUIRED_COLUMN_COUNTS[kind]]


def _compute_group_metric(
    df: DataFrame, by: Sequence[str], kind: str, *columns: str
) -> DataFrame:
    """Return each group's key and its violation count for one check, or its row count for ``min_rows``."""
    values_df = df.select(
        *by,
        *(
            F.col(quoted(name)).alias(alias)
            for name, alias in zip(columns, ("_a", "_b"))
        ),
    )
    match kind:
        case "parity":
            return values_df.groupBy(*by).agg(
                F.abs(F.count_distinct("_a") - F.count_distinct("_b"))
            )
        case "dependency":
            return (
                checks.find_dependency_violations(values_df, [*by, "_a"], "_b")
                .groupBy(*by)
                .count()
            )
        case "unique":
            return (
                values_df.groupBy(*by, "_a")
                .count()
                .filter(F.col("count") > 1)
                .groupBy(*by)
                .count()
            )
        case "order":
            return checks.check_rank_agreement_by_group(
                values_df, "_a", "_b", by
            ).select(*by, "violations")
    return values_df.groupBy(*by).count()
