from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assayer.sources.results import ResultTable, read_result
from tests.support import assert_rows_equal, frame

SCHEMA = "key bigint, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return ResultTable(spark, tmp_path / "a table", SCHEMA)


def test_new_table_is_empty_with_declared_schema(table):
    assert not table.exists()
    assert (table.read().dtypes, table.read().count()) == (
        [("key", "bigint"), ("value", "string")],
        0,
    )


def test_reading_missing_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ResultTable(spark, tmp_path / "nothing").read()


def test_append_keeps_existing_files_and_fills_missing_columns_with_null(
    spark, table, rows
):
    existing_files = set(table.append(rows((1, "a"))).read().inputFiles())
    table.append(spark.range(1).selectExpr("2 AS key"))
    assert_rows_equal(table.read(), [(1, "a"), (2, None)])
    assert existing_files < set(table.read().inputFiles())


def test_append_rejects_unknown_column(table, rows):
    with pytest.raises(ValueError, match="extra"):
        table.append(rows((1, "a")).withColumn("extra", F.lit(1)))


def test_replace_preserves_snapshot_for_existing_reader(table, rows):
    snapshot_df = table.append(rows((1, "a"))).read()
    table.replace(rows((2, "b")))
    assert_rows_equal(table.read(), [(2, "b")])
    assert_rows_equal(snapshot_df, [(1, "a")])
    assert_rows_equal(table.clear().read(), [])


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows((1, "a")))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('broken')) AS key")
        )
    assert_rows_equal(table.read(), [(1, "a")])


def test_append_is_idempotent_per_batch_id(table, rows):
    for batch_id in (0, -3, 0, -3):
        table.append(rows((batch_id, "a")), batch_id)
    assert table.batch_ids() == {0, -3}
    assert_rows_equal(table.read(), [(0, "a"), (-3, "a")])
    assert_rows_equal(table.read_batches({-3}), [(-3, "a")])


def test_replaced_and_staged_folders_are_listed_as_unused_but_not_deleted(table, rows):
    table.replace(rows((1, "a"))).replace(rows((2, "b"))).stage(rows((3, "c")))
    unused_folders = table.unused_folders()
    assert len(unused_folders) == 2 and all(
        Path(folder).is_dir() for folder in unused_folders
    )
    assert_rows_equal(table.read(), [(2, "b")])


@pytest.mark.parametrize("broadcast_rows", [100, -1])
def test_upsert_replaces_all_rows_with_matching_keys(
    table, rows, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("assayer.plans.joins.MAX_BROADCAST_ROWS", broadcast_rows)
    table.upsert(rows((1, "a"), (1, "b"), (2, "c"), (3, "d")), ["key"])
    table.upsert(
        rows((1, "e"), (4, "f"), (4, "f")),
        ["key"],
        batch_id=7,
        keys=rows((1, None), (2, None), (4, None)),
    )
    table.upsert(rows((1, "replayed")), ["key"], batch_id=7)
    assert_rows_equal(table.read(), [(1, "e"), (3, "d"), (4, "f"), (4, "f")])
    assert_rows_equal(
        table.upsert(rows((2, "back")), ["key"]).read().filter("key = 2"), [(2, "back")]
    )


def test_upsert_of_new_keys_does_not_rewrite_existing_files(table, rows):
    existing_files = set(table.append(rows((1, "a"))).read().inputFiles())
    assert existing_files < set(
        table.upsert(rows((2, "b")), ["key"]).read().inputFiles()
    )


def test_plain_parquet_reader_sees_only_current_rows(spark, table, rows):
    table.append(rows((1, "a"), (2, "b"))).upsert(rows((1, "c")), ["key"]).append(
        rows((3, "d"))
    ).stage(rows((4, "e")))
    assert sorted(pq.read_table(table.folder)["value"].to_pylist()) == ["b", "c", "d"]
    assert_rows_equal(read_result(spark, table.path), [(1, "c"), (2, "b"), (3, "d")])


def test_skips_empty_version_left_by_interrupted_write(table, rows):
    Path(table.replace(rows((1, "a"))).path, "version=1").mkdir()
    assert_rows_equal(table.read(), [(1, "a")])
    assert_rows_equal(table.replace(rows((2, "b"))).read(), [(2, "b")])
