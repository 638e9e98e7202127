"""Validate loads whose rows may arrive in any order, and forward only those that pass.

There is no completion signal here, so loads are validated once the stream has drained. If rows are read in arrival
order, ``load_monitor`` can close and publish loads continuously instead.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.predicates import any_of
from assayer.operators.checks import screen_ids_against_times
from assayer.plans.joins import filter_by_keys, broadcast_or_salted_join
from assayer.sources.results import ResultTable
from assayer.streaming.runner import start_stream

LOAD_KEY = ("load_id",)
LOAD_VERDICTS_SCHEMA = """load_id bigint, row_count bigint, empty_failed boolean, parity_failed boolean, order_failed boolean,
                   forwarded boolean"""

# Takes rows and grouping keys; returns each group's ``row_count`` and a boolean ``<check>_failed`` per check.
ScreeningFunction = Callable[[DataFrame, Sequence[str]], DataFrame]
# Takes the rows of some loads and their distinct ``load_id`` values; returns verdicts with ``load_id`` and ``forwarded``.
ValidationFunction = Callable[[DataFrame, DataFrame], DataFrame]


def screen_loads(
    rows: DataFrame,
    loads: DataFrame,
    screen: ScreeningFunction = screen_ids_against_times,
) -> DataFrame:
    """Return ``loads`` with the results of ``screen``, ``empty_failed``, and ``forwarded`` (true if all checks pass)."""
    check_results = screen(rows, LOAD_KEY)
    return (
        loads.join(check_results, list(LOAD_KEY), "left")
        .fillna(
            {"row_count": 0}
            | dict.fromkeys(get_failure_flag_columns(check_results), False)
        )
        .withColumn("empty_failed", F.col("row_count") == 0)
        .withColumn(
            "forwarded",
            ~any_of(
                *map(F.col, ["empty_failed", *get_failure_flag_columns(check_results)])
            ),
        )
    )


def get_failure_flag_columns(check_results: DataFrame) -> list[str]:
    """Return the names of the ``<check>_failed`` columns."""
    return [name for name in check_results.columns if name.endswith("_failed")]


def first_failed_check(check_results: DataFrame) -> Column:
    """Return the name of each load's first failed check in the output of ``screen_loads``, or null if all passed."""
    return F.coalesce(
        *(F.when(F.col(name), name) for name in get_failure_flag_columns(check_results))
    )


def forward_healthy_loads(
    rows: DataFrame,
    expected_loads: DataFrame,
    verdicts: ResultTable,
    downstream: ResultTable,
    state_dir: str,
    validate: ValidationFunction = screen_loads,
) -> None:
    """Ingest all available rows, record each new load's verdicts, and upsert the valid loads into ``downstream``.

    ``expected_loads`` is a stream of the loads that should arrive, used to detect empty loads. A load may span
    micro-batches, so rows are only staged while the stream runs; if interrupted, the next call finishes the work.
    A load that receives more rows in a later call is revalidated, then forwarded or retracted as a whole.
    """
    load_markers = expected_loads.select(*LOAD_KEY, F.lit(True).alias("_announced"))
    arrivals = rows.unionByName(load_markers, allowMissingColumns=True)
    staging_table = ResultTable(
        rows.sparkSession, f"{state_dir}/arrivals", arrivals.schema
    )
    start_stream(arrivals, state_dir, staging_table.append).awaitTermination()

    last_processed_id, last_staged_id = (
        max(table.batch_ids(), default=-1) for table in (downstream, staging_table)
    )
    if last_processed_id == last_staged_id:
        return
    pending = staging_table.read_batches(
        range(last_processed_id + 1, last_staged_id + 1)
    )
    loads = pending.select(*LOAD_KEY).distinct()
    if last_processed_id >= 0:
        pending = pending.unionByName(
            filter_by_keys(
                staging_table.read_batches(range(last_processed_id + 1)),
                loads,
                LOAD_KEY,
            )
        )
    data_rows = pending.filter(F.col("_announced").isNull()).drop("_announced")
    verdicts.upsert(validate(data_rows, loads), LOAD_KEY, last_staged_id, keys=loads)
    rejected_loads = (
        verdicts.read_batches({last_staged_id})
        .filter(~F.col("forwarded"))
        .select(*LOAD_KEY)
    )
    downstream.upsert(
        broadcast_or_salted_join(data_rows, rejected_loads, LOAD_KEY, "anti"),
        LOAD_KEY,
        last_staged_id,
        keys=loads,
    )
