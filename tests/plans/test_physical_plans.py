"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from assayer.jobs.catalog import get_all_jobs
from assayer.operators.checks import check_ids_against_times
from assayer.operators.health import count_rows_by_hour, monitor_volume
from assayer.operators.stacking import stack_expiry
from assayer.sources.schemas import PURCHASE_ORDER, SUBSCRIPTION_KEY
from assayer.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plan_of_job(spark, data_root, plan_of):
    return lambda name: plan_of(get_all_jobs()[name](spark, str(data_root / "sf0.001")))


def test_stacking_shuffles_full_rows_once_without_python_udfs(
    spark, data_root, any_layout, plan_of
):
    purchases_df = read_table(spark, data_root / "sf0.01", "purchase_summary")
    plan = plan_of(stack_expiry(purchases_df, SUBSCRIPTION_KEY, PURCHASE_ORDER))
    plan_above_scan, *scans = re.split(r"FileScan parquet \[[^]]*load_id", plan)
    assert len(scans) == 1
    assert plan_above_scan.count("Exchange hashpartitioning") == 1
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize(
    ("operator", "most_reads"),
    [
        pytest.param(check_ids_against_times, 4, id="dataset tests"),
        pytest.param(
            lambda df: stack_expiry(df, SUBSCRIPTION_KEY, PURCHASE_ORDER),
            4,
            id="stacking",
        ),
        pytest.param(
            lambda df: monitor_volume(df, "created_at"), 1, id="hourly volume"
        ),
    ],
)
def test_table_scans_are_bounded_including_counts_and_samples(
    spark, data_root, tiny_slices, operator, most_reads
):
    purchases_df = read_table(spark, data_root / "sf0.01", "purchase_summary")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    operator(purchases_df.mapInArrow(count_rows, purchases_df.schema)).write.format(
        "noop"
    ).mode("overwrite").save()
    assert 1 <= rows_read.value / purchases_df.count() <= most_reads


def test_hourly_volume_uses_column_pruning_and_predicate_pushdown(
    spark, data_root, plan_of
):
    plan = plan_of(
        count_rows_by_hour(
            read_table(spark, data_root / "sf0.001", "purchase_summary"), "created_at"
        )
    )
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<created_at:timestamp>"
    }
    assert "PushedFilters: [IsNotNull(created_at)]" in plan
