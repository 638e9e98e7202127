"""Tests for pruning the historical data that a micro-batch lookup scans."""

from assayer.plans.joins import prune_by_value_ranges, filter_by_keys
from assayer.sources.results import ResultTable
from assayer.streaming.runner import LOOKUP_PAGE_ROWS
from tests.support import assert_rows_equal, frame

BATCH_ROWS = 20_000


def count_scanned_rows(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_recurring_key_lookup_scans_few_pages_per_batch(spark, tmp_path):
    def make_batch(batch_id: int):
        ids_df = spark.range(
            batch_id * BATCH_ROWS, (batch_id + 1) * BATCH_ROWS, numPartitions=1
        )
        return ids_df.selectExpr(f"if(id % {BATCH_ROWS} = 0, 7, id) AS key")

    table = ResultTable(spark, tmp_path, page_rows=LOOKUP_PAGE_ROWS)
    num_prior_batches = 12
    for batch_id in range(num_prior_batches):
        table.append(make_batch(batch_id).sortWithinPartitions("key"), batch_id)
    new_batch_df = make_batch(num_prior_batches)

    assert (
        filter_by_keys(table.read(), new_batch_df, ["key"]).count()
        == 1 + num_prior_batches
    )
    scanned_rows = count_scanned_rows(
        prune_by_value_ranges(table.read(), new_batch_df, "key")
    )
    assert scanned_rows <= 2 * LOOKUP_PAGE_ROWS * num_prior_batches < BATCH_ROWS


def test_range_pruning_keeps_all_matches_for_sparse_keys(spark):
    values = [
        [value] for value in (-(2**63), 2**63 - 1, *(n * 2**56 for n in range(-60, 60)))
    ]
    df = frame(spark, [*values, [None]], "key bigint")
    assert_rows_equal(prune_by_value_ranges(df, df, "key"), values)
    assert_rows_equal(prune_by_value_ranges(df, df.filter("key IS NULL"), "key"), [])
