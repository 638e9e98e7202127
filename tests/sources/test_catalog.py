"""Tests for accessing result tables through the catalog with plain SQL."""

from unittest.mock import patch

import pytest

from assayer.sources import catalog
from assayer.sources.catalog import name_result, write_results
from assayer.sources.results import ResultTable
from tests.support import assert_rows_equal, frame

VERDICTS_SCHEMA = "test_id string, isFailed boolean, info array<struct<row_id: bigint>>"


def test_write_results_and_sql_insert_append_to_same_table(spark):
    write_results(
        frame(spark, [("a", True, [(1,)])], VERDICTS_SCHEMA), "default.lasting"
    )
    write_results(
        frame(spark, [(False, "b")], "isFailed boolean, test_id string"),
        "default.lasting",
    )
    other_session = spark.newSession()
    other_session.sql("INSERT INTO lasting (test_id) VALUES ('c')")
    actual_df = other_session.sql(
        "SELECT test_id, isFailed, info[0].row_id FROM lasting"
    )
    assert_rows_equal(
        actual_df, [("a", True, 1), ("b", False, None), ("c", None, None)]
    )
    with pytest.raises(ValueError, match="no columns"):
        write_results(spark.range(1), "default.lasting")
    with pytest.raises(ValueError, match="partitioned by"):
        write_results(frame(spark, [], VERDICTS_SCHEMA), "default.lasting", batch_id=0)


def test_batch_replay_is_idempotent_after_crash_before_catalog_update(spark):
    def write_batch(test_id: str, batch_id: int) -> None:
        write_results(
            frame(spark, [(test_id,)], "test_id string"), "default.batched", batch_id
        )

    def publish_then_fail(*args) -> None:
        original_publish(*args)
        raise InterruptedError("stopped by the test")

    write_results(
        frame(spark, [("a", True, None)], VERDICTS_SCHEMA),
        "default.batched",
        batch_id=0,
    )
    original_publish = catalog.publish_folder
    with patch.object(catalog, "publish_folder", publish_then_fail), pytest.raises(
        InterruptedError
    ):
        write_batch("b", 1)
    assert spark.table("batched").count() == 1
    write_batch("b", 1)
    files_before_replay = sorted(spark.table("batched").inputFiles())
    write_batch("replayed", 0)
    assert sorted(spark.table("batched").inputFiles()) == files_before_replay
    assert_rows_equal(
        spark.newSession().sql("SELECT * FROM batched"),
        [("a", True, None, 0), ("b", None, None, 1)],
    )


def test_registered_table_tracks_latest_version_and_accepts_inserts(spark, tmp_path):
    def make_df(*rows: tuple):
        return frame(spark, rows, "key bigint, value string")

    table = ResultTable(spark, tmp_path / "it's named").append(
        make_df((1, "a"), (2, "b"))
    )
    name_result(table, "default.followed")
    spark.sql("INSERT INTO followed (key) VALUES (3)")
    name_result(table.upsert(make_df((1, "c"), (1, "d")), ["key"]), "default.followed")
    assert_rows_equal(
        spark.table("followed"), [(1, "c"), (1, "d"), (2, "b"), (3, None)]
    )
    assert spark.catalog.getTable("followed").tableType == "EXTERNAL"


def test_registration_does_not_overwrite_unrelated_table(spark, tmp_path):
    spark.range(2).write.saveAsTable("taken")
    with pytest.raises(ValueError, match="exists"):
        name_result(
            ResultTable(spark, tmp_path).replace(spark.range(1)), "default.taken"
        )
    assert spark.table("taken").count() == 2
