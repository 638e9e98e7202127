"""Tests for closing, validating and publishing loads while the streaming query runs."""

from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from assayer.jobs.streams.jobs import stream_load_closing, stream_rule_driven_checks
from assayer.sources.results import read_result
from assayer.sources.schemas import TABLE_SCHEMAS
from assayer.sources.tables import stream_table
from assayer.streaming.load_monitor import LoadTables, monitor_loads
from assayer.streaming.runner import catch_up
from tests.odd_tables import split_into_arrival_batches, generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    stop_at_commit,
    write_tables,
)


def at(minutes: float, microseconds: int = 0):
    return day(0, minutes=minutes, microseconds=microseconds)


def purchases(*rows: tuple) -> list[tuple]:
    """Build purchase rows from (load_id, transaction_id, received_at) tuples."""
    return [
        (1, 1, None, txn_id, day(-9, seconds=txn_id), received_at, load_id)
        for load_id, txn_id, received_at in rows
    ]


def no_thirteen(rows, by):
    has_thirteen = F.bool_or(F.col("transaction_id") == 13)
    return rows.groupBy(*by).agg(
        F.count("*").alias("row_count"), has_thirteen.alias("thirteen_failed")
    )


def test_running_monitor_publishes_valid_loads_on_close(spark, tmp_path):
    def ingest_batch(file_name: str, *rows: tuple) -> None:
        write_tables(tmp_path / "in", file_name, purchase_summary=purchases(*rows))
        catch_up(query)

    log_rows = [{"load_id": 3, "finished_at": at(5)}, {"load_id": 4}]
    data_dir = write_tables(
        tmp_path / "in",
        purchase_summary=purchases((1, 10, at(0)), (2, 12, at(0))),
        load_log=log_rows,
    )
    purchase_stream = stream_table(spark, data_dir, "purchase_summary")
    tables = LoadTables.under(spark, str(tmp_path / "out"), purchase_stream.schema)
    log_stream = stream_table(spark, data_dir, "load_log")
    query = monitor_loads(
        purchase_stream,
        log_stream,
        tables,
        no_thirteen,
        timedelta(minutes=10),
        every="100 milliseconds",
    )
    try:
        catch_up(query)
        ingest_batch("exactly_at_the_timeout", (2, 13, at(10)))
        assert_rows_equal(tables.verdicts.read(), [(3, at(5), 0, "empty")])
        ingest_batch("a_microsecond_later", (5, 50, at(10, 1)))
        assert_rows_equal(tables.published.read().select("transaction_id"), [[10]])
        ingest_batch("much_later", (1, 11, at(21)), (1, 9, at(1)), (6, 60, at(21)))
        assert query.isActive
    finally:
        query.stop()
    assert_rows_equal(
        tables.overview(),
        [
            (1, at(10), 1, 2, "published", 1),
            (2, at(20), 2, 0, "thirteen_failed", 0),
            (3, at(5), 0, 0, "empty", 0),
            (4, None, 0, 0, "open", 0),
            (5, at(20, 1), 1, 0, "published", 1),
            (6, at(31), 1, 0, "open", 0),
        ],
    )
    all_files_df = spark.read.parquet(
        *map(str, (tmp_path / "out/published_loads").rglob("*.parquet"))
    )
    assert_rows_equal(all_files_df.select("transaction_id"), [[10], [50]])
    assert_rows_equal(tables.late.read().select("transaction_id"), [[9], [11]])


@pytest.mark.parametrize(
    ("table", "after"), [("load_arrivals", True), ("published_loads", False)]
)
def test_restart_resumes_open_loads(
    spark, tmp_path, monkeypatch, tiny_slices, table, after
):
    monkeypatch.setattr(
        "assayer.plans.joins.MAX_BROADCAST_ROWS", -1 if after else 1_000
    )
    tables = generate_edge_case_tables(seed=2)
    first_batch, second_batch = split_into_arrival_batches(
        tables["purchase_summary"], parts=2
    )
    data_dir = write_tables(
        tmp_path / "in", purchase_summary=first_batch, load_log=tables["load_log"][::2]
    )
    with stop_at_commit(table, after=after), pytest.raises(
        StreamingQueryException, match="stopped by"
    ):
        stream_load_closing(spark, data_dir, tmp_path / "out")
    write_tables(tmp_path / "in", "rest", purchase_summary=second_batch)
    assert_matches_sql(
        stream_load_closing(spark, data_dir, tmp_path / "out"),
        stream_load_closing,
        data_dir,
    )


def test_loads_sharing_state_keys_close_independently(spark, tmp_path):
    def ingest_batch(file_name: str, *arrivals: tuple):
        data_dir = write_tables(
            tmp_path / "in",
            file_name,
            purchase_summary=purchases(*arrivals),
            load_log=[],
        )
        purchase_stream, log_stream = (
            stream_table(spark, data_dir, table)
            for table in ("purchase_summary", "load_log")
        )
        query = monitor_loads(purchase_stream, log_stream, tables)
        query.awaitTermination()
        return query

    def build_expected_verdicts(count: int) -> list[tuple]:
        return [(2**62 + n, at(n + 60), 1, "published") for n in range(count)]

    tables = LoadTables.under(
        spark, str(tmp_path / "out"), TABLE_SCHEMAS["purchase_summary"]
    )
    query = ingest_batch("first", *((2**62 + n, n, at(n)) for n in range(4_000)))
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 1_024
    assert_rows_equal(tables.verdicts.read(), build_expected_verdicts(3_939))
    ingest_batch("late", (2**62, 1, at(4_030)))
    assert_rows_equal(tables.verdicts.read(), build_expected_verdicts(3_970))
    assert_rows_equal(tables.late.read().select("load_id"), [[2**62]])


def test_publish_plan_has_single_join(spark, tmp_path, capsys):
    arrivals = purchases(
        (1, 10, at(0)), (1, 11, at(90)), (2, 13, at(0)), (3, 30, at(90))
    )
    data_dir = write_tables(tmp_path / "in", purchase_summary=arrivals, load_log=[])
    purchase_stream, log_stream = (
        stream_table(spark, data_dir, table)
        for table in ("purchase_summary", "load_log")
    )
    tables = LoadTables.under(spark, str(tmp_path / "out"), purchase_stream.schema)
    with patch.object(
        tables.published, "append", wraps=tables.published.append
    ) as append_spy:
        monitor_loads(
            purchase_stream, log_stream, tables, no_thirteen
        ).awaitTermination()
    assert_rows_equal(tables.published.read().select("transaction_id"), [[10]])
    append_spy.call_args.args[0].explain()
    assert capsys.readouterr().out.count("Join ") == 1


def test_null_load_id_fails_the_query(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, purchase_summary=purchases((None, 1, at(0))), load_log=[]
    )
    with pytest.raises(StreamingQueryException, match="no load_id"):
        stream_load_closing(spark, data_dir)


def test_new_rule_applies_to_later_loads_and_invalid_rule_blocks_none(spark, tmp_path):
    def ingest_load(load_id: int, *rules: tuple) -> None:
        duplicates = purchases((load_id, load_id, at(0)), (load_id, load_id, at(0)))
        data_dir = write_tables(
            tmp_path / "in",
            f"load{load_id}",
            purchase_summary=duplicates,
            load_log=[],
            check_rules=rules,
        )
        stream_rule_driven_checks(spark, data_dir, tmp_path / "out")

    ingest_load(1)
    ingest_load(
        2, (1, "broken", "unique", "purchase_summary", "Transaction_id", None, None)
    )
    ingest_load(
        3,
        (2, "no id twice", "unique", "purchase_summary", "transaction_id", None, None),
    )
    assert_rows_equal(
        read_result(spark, tmp_path / "out/checked_loads").select("load_id"),
        [[1], [1], [2], [2]],
    )
    verdicts_df = read_result(spark, tmp_path / "out/load_rule_verdicts")
    actual_df = verdicts_df.select(
        "load_id",
        "rule_id",
        "violations",
        F.col("message").contains("'Transaction_id'"),
    )
    assert_rows_equal(
        actual_df, [(2, 1, None, True), (3, 1, None, True), (3, 2, 1, None)]
    )
