"""Discover uniqueness, functional dependency and ordering rules that hold exactly or approximately in a table.

Every column pair produces candidate rules, so one shuffle per candidate would shuffle the table dozens of times.
Instead, scans resolve as much as possible and only the remaining rows are shuffled. Value pairs are counted only where
both values are duplicated, and each row is sorted at most once per column to cover all unresolved ordering rules.
All counts are exact.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from itertools import chain, combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

from assayer.functions.times import as_utc_timestamp
from assayer.plans.concurrency import run_concurrently
from assayer.plans.joins import nullify_with_bloom_filter
from assayer.plans.lineage import materialize
from assayer.plans.windows import SLICE_COL, slice_by_value

_CANDIDATES_SCHEMA = """rule_id bigint, target_table string, check_kind string, column_a string, column_b string,
                 left int, right int"""
# Indexes of the source columns for a pair of values ``a`` and ``b``.
_PAIR_KEY = ["left", "right"]
_COUNT_COLUMNS = ["checked_rows", "repeating", "agreeing", "overtaken"]
_INT64_MIN = -(2**63)
_SORTED_ROWS_PER_TASK = 2_000_000


def measure_candidate_rules(
    tables: Mapping[str, DataFrame], tolerance_percent: int = 5
) -> DataFrame:
    """Return one row per candidate rule on the integer and timestamp columns of the given tables.

    ``checked_rows`` counts the rows where the rule's columns are not null. ``offending_rows`` depends on the rule kind:

    * ``unique``: duplicate rows, excluding the first row for each value;
    * ``dependency``: the minimum number of rows to remove so that each ``column_a`` maps to one ``column_b``;
    * ``order``: rows for which another row has a smaller ``column_a`` but a greater ``column_b``.

    A rule is ``suggested`` if it checked at least one row and at most ``tolerance_percent`` of those rows violate it.
    Input tables must be deterministic, because they are read more than once.
    """
    columns_by_table = {
        name: columns
        for name, table in tables.items()
        if (columns := _get_candidate_columns(table))
    }
    if not columns_by_table:
        raise ValueError("no table has an integer or timestamp column")
    spark = next(iter(tables.values())).sparkSession
    pair_counts_df = reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            (
                partial(_compute_pair_counts, name, tables[name])
                for name in columns_by_table
            ),
        ),
    )

    rules = [
        (name, kind, a, None if a == b else b, left, right)
        for name, columns in columns_by_table.items()
        for (left, a), (right, b) in product(enumerate(columns), repeat=2)
        for kind in (["unique"] if a == b else ["dependency", "order"])
    ]
    candidates_df = spark.createDataFrame(
        [(rule_id, *rule) for rule_id, rule in enumerate(rules, 1)], _CANDIDATES_SCHEMA
    )
    checked_rows = F.col("checked_rows")
    offending_rows = F.col("offending_rows")
    rows_to_remove = F.col("repeating") - F.col("agreeing")
    return (
        candidates_df.join(pair_counts_df, ["target_table", *_PAIR_KEY], "left")
        .fillna(0)
        .withColumn(
            "offending_rows",
            F.when(F.col("check_kind") == "order", F.col("overtaken")).otherwise(
                rows_to_remove
            ),
        )
        .select(*candidates_df.drop(*_PAIR_KEY).columns, checked_rows, offending_rows)
        .withColumn(
            "suggested",
            (checked_rows > 0)
            & (100 * offending_rows <= tolerance_percent * checked_rows),
        )
    )


def to_check_rules(candidates_df: DataFrame) -> DataFrame:
    """Convert the suggested rules to the schema expected by ``run_rules``."""
    label = F.format_string(
        "%s %s(%s)",
        "target_table",
        "check_kind",
        F.concat_ws(", ", "column_a", "column_b"),
    )
    return candidates_df.filter("suggested").select(
        *(
            "rule_id",
            label.alias("test_id"),
            "check_kind",
            "target_table",
            "column_a",
            "column_b",
        ),
        F.lit(None).cast("bigint").alias("min_rows"),
    )


def _get_candidate_columns(table: DataFrame) -> list[str]:
    supported_types = IntegralType | TimestampType | TimestampNTZType
    return [
        field.name
        for field in table.schema
        if isinstance(field.dataType, supported_types)
    ]


def _compute_pair_counts(name: str, table: DataFrame) -> DataFrame:
    """Compute ``checked_rows`` and the following counts for each ordered column pair, including self-pairs.

    * ``repeating``: duplicate rows, excluding the first row for each ``a``;
    * ``agreeing``: the same count, limited to rows with the most frequent ``b`` for their ``a`` (0 for self-pairs);
    * ``overtaken``: out-of-order rows, for which another row has a smaller ``a`` and a greater ``b``.
    """

    def to_bigint(column: str) -> Column:
        is_integer = isinstance(table.schema[column].dataType, IntegralType)
        return (
            F.col(column).cast("bigint")
            if is_integer
            else F.unix_micros(as_utc_timestamp(table, column))
        )

    values = table.select(
        *(
            to_bigint(column).alias(f"b{i}")
            for i, column in enumerate(_get_candidate_columns(table))
        )
    )
    total = values.count()
    jobs = (
        partial(count_fn, values, total)
        for count_fn in (_count_repeats, _count_out_of_order)
    )
    partial_counts = chain(*run_concurrently(table.sparkSession, jobs))
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts)
        .groupBy(*_PAIR_KEY)
        .agg(*(F.sum(count_col).alias(count_col) for count_col in _COUNT_COLUMNS))
        .withColumn("target_table", F.lit(name))
    )


def _aggregate_by_column_pair(
    df: DataFrame, name: str, agg_exprs: Iterable[Column]
) -> DataFrame:
    """Group by ``left`` and return one row per column pair. ``agg_exprs`` has one aggregate per ``right`` column."""
    aggregated_df = df.groupBy("left").agg(F.array(*agg_exprs).alias(name))
    return aggregated_df.select("left", F.posexplode(name).alias("right", name))


def _count_repeats(values: DataFrame, total: int) -> list[DataFrame]:
    """Compute partial ``repeating`` and ``agreeing`` counts. Values that occur only once contribute to neither."""
    columns = values.columns

    def find_duplicate_values(left: int, a: str) -> DataFrame:
        counts_df = (
            values.dropna(subset=a)
            .groupBy(F.col(a).alias("a"))
            .agg(*(F.count(b).alias(b) for b in columns))
        )
        return counts_df.filter(F.col(a) > 1).withColumns(
            {"left": F.lit(left), "rows": F.col(a)}
        )

    duplicates_df = materialize(
        reduce(
            DataFrame.union,
            (find_duplicate_values(*column) for column in enumerate(columns)),
        )
    )
    duplicate_stats = (
        duplicates_df.groupBy("left").agg(F.count("*"), F.sum("rows")).collect()
    )
    masked_df, sparse_indexes = values, set()
    for left, distinct_count, row_count in sorted(duplicate_stats):
        if 2 * row_count <= total:
            duplicate_keys_df = duplicates_df.filter(F.col("left") == left).select(
                F.col("a").alias(columns[left])
            )
            masked_df = nullify_with_bloom_filter(
                masked_df, duplicate_keys_df, columns[left], distinct_count
            )
            sparse_indexes.add(left)

    pairs = list(combinations(sorted(stats.left for stats in duplicate_stats), 2))
    # Split dense pairs (present in most rows) across separate scans so each task's partial aggregates fit in memory.
    dense_pairs = [pair for pair in pairs if sparse_indexes.isdisjoint(pair)]
    scans = [(values, dense_pairs[i :: len(columns)]) for i in range(len(columns))]
    sparse_df = masked_df.dropna(
        how="all", subset=[columns[left] for left in sparse_indexes]
    )
    scans.append(
        (sparse_df, [pair for pair in pairs if not sparse_indexes.isdisjoint(pair)])
    )
    repeating_df = _aggregate_by_column_pair(
        duplicates_df,
        "repeating",
        (F.sum(F.greatest(F.col(b) - 1, F.lit(0))) for b in columns),
    )
    agreeing_dfs = (
        _count_agreeing(scan_df, scan_pairs)
        for scan_df, scan_pairs in scans
        if scan_pairs
    )
    return [repeating_df.withColumn("agreeing", F.lit(0)), *agreeing_dfs]


def _count_agreeing(values: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Compute the ``agreeing`` count for the given column pairs, in both directions."""
    stack_args = chain(
        *(
            (F.lit(left), F.lit(right), values[left], values[right])
            for left, right in pairs
        )
    )
    both_directions = F.stack(
        F.lit(2), "left", "right", "a", "right", "left", "b"
    ).alias(*_PAIR_KEY, "a")
    return (
        values.select(
            F.stack(F.lit(len(pairs)), *stack_args).alias(*_PAIR_KEY, "a", "b")
        )
        .dropna()
        .groupBy(*_PAIR_KEY, "a", "b")
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
        .select(both_directions, "rows")
        .groupBy(*_PAIR_KEY, "a")
        .agg(F.max("rows").alias("commonest"))
        .groupBy(*_PAIR_KEY)
        .agg(F.sum(F.col("commonest") - 1).alias("agreeing"))
    )


def _count_out_of_order(values: DataFrame, total: int) -> list[DataFrame]:
    """Compute partial ``checked_rows`` and ``overtaken`` counts by range-partitioning each column into slices.

    A row whose ``b`` is below the maximum of the preceding slices is out of order, as is any row it would put out of
    order, so only the remaining rows need sorting. A heavily skewed ``a`` gets its own slice, which needs no sorting.
    """
    columns = values.columns
    slice_key = ["left", SLICE_COL]
    exploded_df = values.select(
        F.posexplode(F.array(*columns)).alias("left", "a"), *columns
    ).dropna(subset="a")
    sliced_df = slice_by_value(exploded_df, ["left"], "a")
    # Also exclude the minimum int64 value from the sort, since its window frame bound would overflow.
    sliced_df = sliced_df.withColumn(
        SLICE_COL, F.when(F.col("a") == _INT64_MIN, -1).otherwise(F.col(SLICE_COL))
    )
    slice_stats_df = materialize(_compute_slice_stats(sliced_df, columns))
    joined_df = sliced_df.join(F.broadcast(slice_stats_df), slice_key)

    is_below_prior_max = {
        b: (F.col(b) < F.col(f"{b}_before")).eqNullSafe(True) for b in columns
    }
    unresolved_cols = (
        F.when(F.col(f"{b}_in_doubt") & ~is_below_prior_max[b], F.col(b)).alias(b)
        for b in columns
    )
    num_partitions = max(
        values.sparkSession.sparkContext.defaultParallelism,
        total * len(columns) // _SORTED_ROWS_PER_TASK,
    )
    smaller_a_window = (
        Window.partitionBy(*slice_key)
        .orderBy("a")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    in_slice_flags_df = (
        joined_df.select(*slice_key, "a", *unresolved_cols)
        .dropna(how="all", subset=columns)
        .repartition(num_partitions, *slice_key)
        .select(
            "left",
            *((F.col(b) < F.max(b).over(smaller_a_window)).alias(b) for b in columns),
        )
    )
    return [
        _aggregate_by_column_pair(
            slice_stats_df, "checked_rows", (F.sum(f"{b}_rows") for b in columns)
        ),
        _aggregate_by_column_pair(
            joined_df, "overtaken", map(F.count_if, is_below_prior_max.values())
        ),
        _aggregate_by_column_pair(
            in_slice_flags_df, "overtaken", map(F.count_if, columns)
        ),
    ]


def _compute_slice_stats(sliced_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute per-slice statistics for each column.

    ``_rows`` is the non-null count, ``_before`` is the maximum over the preceding slices, and ``_in_doubt`` marks
    slices that must be sorted to check their order.
    """
    prior_slices_window = (
        Window.partitionBy("left")
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_stat_exprs(right: int, b: str) -> list[Column]:
        prior_max = F.max(F.max(b)).over(prior_slices_window)
        needs_sort = (
            (F.col("left") != right)
            & (F.min("a") < F.max("a"))
            & (F.greatest(F.min(b), prior_max) < F.max(b))
        )
        return [
            F.count(b).alias(f"{b}_rows"),
            prior_max.alias(f"{b}_before"),
            needs_sort.alias(f"{b}_in_doubt"),
        ]

    return sliced_df.groupBy("left", SLICE_COL).agg(
        *chain(*(build_stat_exprs(*column) for column in enumerate(columns)))
    )
