import pytest
from pyspark.sql import functions as F

from assayer.operators.guarded_writes import GuardError, write_guarded
from assayer.sources.results import ResultTable
from tests.support import assert_rows_equal


@pytest.fixture
def table(spark, tmp_path):
    return ResultTable(spark, tmp_path).replace(spark.range(-1, 0))


def test_validates_and_writes_in_single_scan(spark, table):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    df = spark.range(100, numPartitions=2).mapInArrow(count_rows, "id bigint")
    assert (
        write_guarded(
            df, table, min_rows=100, conditions={"not negative": F.col("id") >= 0}
        ).require()
        == 100
    )
    assert (rows_scanned.value, table.read().count()) == (100, 100)


@pytest.mark.parametrize(
    "emptied",
    [
        pytest.param(lambda df: df.filter("id < 0"), id="by a filter"),
        pytest.param(lambda df: df.limit(0), id="before it runs"),
        pytest.param(
            lambda df: df.join(df.filter("id < 0").distinct(), "id"), id="while it runs"
        ),
    ],
)
def test_empty_load_raises_and_leaves_table_unchanged(spark, table, emptied):
    with pytest.raises(GuardError, match="ERROR: row count must be > 0 but is 0"):
        write_guarded(emptied(spark.range(5)), table).require()
    assert_rows_equal(table.read(), [[-1]])


def test_false_or_null_condition_blocks_write(spark, table):
    result = write_guarded(
        spark.range(5),
        table,
        conditions={"small, e.g. 1": F.nullif("id", F.lit(0)) < 4},
    )
    assert_rows_equal(
        result.verdicts(spark),
        [("min_rows", False, 0, 5, False), ("small, e.g. 1", True, 2, 5, False)],
    )
    with pytest.raises(GuardError, match="2 rows fail"):
        result.require()
    assert_rows_equal(table.read(), [[-1]])
