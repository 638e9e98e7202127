from itertools import groupby

import pytest
from pyspark.errors import AnalysisException

from assayer.jobs.checks.jobs import sql_table_function
from assayer.operators.capped_stacking import CappedStacking
from assayer.operators.ordered_rules import apply_ordered
from assayer.sql.table_functions import (
    register_batch_function,
    register_ordered_rule,
    register_table_function,
)
from tests.support import (
    DAY_MS,
    assert_matches_sql,
    assert_rows_equal,
    day,
    frame,
    nulls_first,
    session_settings,
    collect_tuples,
    write_tables,
)

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_udtf_emits_variable_row_count_and_flushes_final_state(spark, capsys):
    def encode_run_lengths(state, row):
        if state and state[1] == row["value"]:
            return (*state[:2], state[2] + 1), []
        return (row["key"], row["value"], 1), [state] if state else []

    rows = [
        (None if n % 3 == 0 else "ab"[n % 2], n, None if n % 50 > 40 else n // 20)
        for n in range(600)
    ]
    df = frame(spark, rows[::-1], "key string, n int, value int")
    query = "SELECT * FROM runs(TABLE({table}) PARTITION BY key ORDER BY n)"
    register_table_function(
        spark, "runs", lambda state, row: (None, [(1,)]), "replaced int"
    )
    register_table_function(
        spark,
        "runs",
        encode_run_lengths,
        "key string, value int, length int",
        finish=lambda state: [state],
    )
    expected_runs = groupby(
        sorted(rows, key=nulls_first), key=lambda row: (row[0], row[2])
    )
    assert_rows_equal(
        spark.sql(query, table=df),
        [(*run_key, len(list(run_rows))) for run_key, run_rows in expected_runs],
    )
    assert_rows_equal(spark.sql(query, table=df.filter("n < 0")), [])
    spark.sql(query, table=df).explain()
    plan = capsys.readouterr().out
    assert "collect_list" not in plan and plan.count("Exchange") == 1


def test_ordered_rule_udtf_matches_dataframe_api_and_keeps_input_columns(spark):
    rows = [(n % 4, n, n * DAY_MS, [str(n)]) for n in range(200)]
    df = frame(spark, rows, "key int, n int, start bigint, notes array<string>")
    stacking = CappedStacking("start")
    register_ordered_rule(spark, "capped", stacking.rule, ["start"], stacking.schema)
    sql_df = spark.sql(
        "SELECT * FROM capped(TABLE({table}) PARTITION BY key ORDER BY n)", table=df
    )
    expected_df = apply_ordered(
        df.drop("notes"), ["key"], ["n"], stacking.rule, ["start"], stacking.schema
    )
    assert_rows_equal(
        sql_df.filter("notes = array(string(n))").drop("notes"),
        collect_tuples(expected_df),
    )
    with pytest.raises(AnalysisException, match="takes a TABLE with the columns"):
        spark.sql("SELECT * FROM capped(TABLE({table}))", table=df.drop("start"))


def test_burst_ends_exactly_one_hour_after_first_row(spark, tmp_path):
    events = [
        (1, 0, 0),
        (1, 0, 0),
        (2, 60, 0),
        (3, 90, 0),
        (2, 120, -1),
        (4, 120, 0),
        (6, 200, 0),
        (5, 200, 0),
    ]
    charges = [
        (transaction_id, 7, 1, day(0, minutes=minute, microseconds=offset_us))
        for transaction_id, minute, offset_us in events
    ]
    assert_rows_equal(
        sql_table_function(spark, write_tables(tmp_path, payment_transaction=charges)),
        [
            (
                7,
                1,
                2,
                2,
                day(0, minutes=60),
                day(0, minutes=120, microseconds=-1),
                3,
                2,
            ),
            (7, 1, 4, 5, day(0, minutes=200), day(0, minutes=200), 2, 2),
        ],
    )


def test_batch_udtf_receives_each_group_in_order_in_bounded_batches(spark, capsys):
    def accumulate_batch(state, batch):
        _, seen_values, max_batch_size = state or (None, [], 0)
        return (
            batch["key"][0].as_py(),
            seen_values + batch["n"].to_pylist(),
            max(max_batch_size, len(batch)),
        ), []

    rows = [(None if n % 3 == 0 else "ab"[n % 2], n) for n in range(100)]
    df = frame(spark, rows[::-1], "key string, n int")
    query = "SELECT * FROM gathered(TABLE({table}) PARTITION BY key ORDER BY n)"
    register_batch_function(
        spark, "gathered", lambda state, batch: (None, [(1,)]), "replaced int"
    )
    register_batch_function(
        spark,
        "gathered",
        accumulate_batch,
        "key string, seen array<int>, largest int",
        lambda state: [state],
    )
    with session_settings(spark, {ARROW_BATCH_SIZE_KEY: "7"}):
        actual = sorted(collect_tuples(spark.sql(query, table=df)), key=nulls_first)
    assert actual == [
        (group, [n for key, n in rows if key == group], 7) for group in (None, "a", "b")
    ]
    assert_rows_equal(spark.sql(query, table=df.filter("n < 0")), [])
    spark.sql(query, table=df).explain()
    plan = capsys.readouterr().out
    assert "collect_list" not in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize("batch_rows", [1, 2, 7])
def test_bursts_are_independent_of_arrow_batch_size(spark, tmp_path, batch_rows):
    charges = [
        (n // 2 % 9, n % 3 or n % 4, 1, day(0, minutes=n * n % 1_000))
        for n in range(150)
    ]
    data_dir = write_tables(tmp_path, payment_transaction=charges + charges[:20])
    with session_settings(spark, {ARROW_BATCH_SIZE_KEY: str(batch_rows)}):
        assert_matches_sql(
            sql_table_function(spark, data_dir), sql_table_function, data_dir
        )
