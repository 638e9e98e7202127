"""Test approximate aggregations against exact results, and evaluate the models on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest

from assayer.jobs.catalog import get_family_jobs
from assayer.jobs.estimates import jobs
from assayer.models.lapse_risk import score_lapse_risk
from assayer.operators.cleaning import filter_complete_purchases
from assayer.operators.estimates import find_heavy_hitters
from assayer.sources.schemas import PURCHASE_COLUMNS
from assayer.sources.tables import read_table
from tests.support import (
    DAY_MS,
    assert_rows_equal,
    day,
    ms,
    read_rows,
    records,
    reference_stacked_expiries,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module", params=["large_dir", "odd_dir"])
def purchases(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, read_rows(data_dir, "purchase_summary")


def compute_roc_auc(rows, label_col, score_col) -> float:
    positives, negatives = (
        np.array([row[score_col] for row in rows if row[label_col] is label])
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_distinct_estimates_are_within_two_percent(spark, purchases):
    data_dir, rows = purchases
    rows_by_day = defaultdict(list)
    for row in rows:
        rows_by_day[row["received_at"].date()].append(row)
    estimates = records(
        jobs.approx_distinct_parity(spark, data_dir).orderBy("received_day")
    )
    assert [(e["received_day"], e["row_count"]) for e in estimates] == sorted(
        (d, len(r)) for d, r in rows_by_day.items()
    )
    for name, column in (("ids", "transaction_id"), ("times", "created_at")):
        cumulative = set()
        for estimate in estimates:
            daily = {row[column] for row in rows_by_day[estimate["received_day"]]} - {
                None
            }
            cumulative |= daily
            assert estimate[f"day_{name}"] == pytest.approx(
                len(daily), rel=0.02, abs=2 if daily else 0
            )
            assert estimate[f"total_{name}"] == pytest.approx(
                len(cumulative), rel=0.02, abs=2 if cumulative else 0
            )


def test_all_null_day_has_zero_distinct_count(spark, tmp_path):
    rows = [
        {"received_at": day(-1)},
        {"received_at": day(0), "transaction_id": 1},
        {"received_at": day(400)},
    ]
    estimates_df = jobs.approx_distinct_parity(
        spark, write_tables(tmp_path, purchase_summary=rows)
    )
    assert_rows_equal(
        estimates_df.drop("received_day", "row_count"),
        [(0, 0, 0, 0), (1, 0, 1, 0), (0, 0, 1, 0)],
    )


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, purchases):
    data_dir, rows = purchases
    lags = defaultdict(list)
    for row in rows:
        if row["created_at"]:
            lags[row["product_id"]].append(
                (row["received_at"] - row["created_at"]) // timedelta(microseconds=1)
            )
    estimates = collect_tuples(jobs.approx_arrival_lag(spark, data_dir))
    assert len(estimates) == len(lags)
    for product_id, count, *quantiles, max_lag in estimates:
        sorted_lags = sorted(lags[product_id])
        assert (count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.002) * count)
            max_rank = math.ceil((probability + 0.002) * count)
            assert value in sorted_lags[max(min_rank - 1, 0) : max_rank]


def test_lags_beyond_double_precision_are_exact(spark, tmp_path):
    rows = [
        (1, 1, None, n, day(-700_000), day(0, microseconds=2 * n + 1), 1)
        for n in range(10)
    ]
    lags = [700_000 * DAY_MS * 1_000 + microseconds for microseconds in (9, 17, 19, 19)]
    assert_rows_equal(
        jobs.approx_arrival_lag(spark, write_tables(tmp_path, purchase_summary=rows)),
        [(1, 10, *lags)],
    )


def test_finds_heavy_hitter_chains_with_exact_counts(spark, purchases):
    data_dir, rows = purchases
    chain_sizes = Counter((row["user_id"], row["product_id"]) for row in rows)
    heavy_hitters = [
        (*chain_key, size, len(rows))
        for chain_key, size in chain_sizes.items()
        if size > len(rows) / 1000
    ]
    assert_rows_equal(jobs.approx_heavy_chains(spark, data_dir), heavy_hitters)


def test_small_sample_finds_heavy_hitters_just_above_threshold(spark):
    keys_df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id < 50001 THEN NULL WHEN id < 100001 THEN -1 ELSE id END AS k"
    )
    assert_rows_equal(
        find_heavy_hitters(keys_df, ["k"], min_share=0.05), [(None, 50_001, 1_000_000)]
    )


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_volume_model_beats_mean_baseline_and_flags_empty_hours(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    timestamps = (
        row["created_at"] for row in read_rows(data_dir, "payment_transaction")
    )
    counts = Counter(
        ms(timestamp) // 3_600_000 for timestamp in timestamps if timestamp
    )
    series = [counts[hour] for hour in range(min(counts), max(counts) + 1)]
    hours = records(jobs.learned_hourly_volume(spark, data_dir).orderBy("hour_start"))

    assert [hour["row_count"] for hour in hours] == series[-1344:]
    assert all(0 <= hour["min_rows"] <= hour["expected_rows"] for hour in hours)
    train_mean = fmean(series[:-1344])
    mse = fmean((hour["row_count"] - hour["expected_rows"]) ** 2 for hour in hours)
    assert mse < 0.9 * fmean((hour["row_count"] - train_mean) ** 2 for hour in hours)
    assert fmean(hour["isFailed"] for hour in hours if hour["row_count"]) < 0.1
    assert all(hour["isFailed"] for hour in hours if not hour["row_count"])


def test_fault_scores_rank_held_out_loads_without_label_leakage(
    spark, medium_dir, tmp_path
):
    load_log = sorted(
        read_rows(medium_dir, "load_log"), key=lambda load: load["load_id"]
    )
    rows = read_rows(medium_dir, "purchase_summary")
    load_sizes = Counter(row["load_id"] for row in rows)
    train_size = len(load_log) * 7 // 10
    scored_df = jobs.learned_faulty_loads(spark, medium_dir)

    held_out = [
        (load["load_id"], load_sizes[load["load_id"]], load["marked_faulty"])
        for load in load_log[train_size:]
    ]
    assert_rows_equal(scored_df.drop("fault_score"), held_out)
    assert compute_roc_auc(records(scored_df), "marked_faulty", "fault_score") > 0.75
    masked_log = load_log[:train_size] + [
        load | {"marked_faulty": None} for load in load_log[train_size:]
    ]
    rescored_df = jobs.learned_faulty_loads(
        spark, write_tables(tmp_path, load_log=masked_log, purchase_summary=rows)
    )
    assert_rows_equal(
        rescored_df.drop("marked_faulty"),
        collect_tuples(scored_df.drop("marked_faulty")),
    )


def test_lapse_risk_ranks_expiring_subscriptions_without_temporal_leakage(
    spark, medium_dir
):
    cutoff = jobs.LAPSE_CUTOFF
    timestamps_by_chain = defaultdict(list)
    expiring = []
    for purchase in {
        tuple(row[name] for name in PURCHASE_COLUMNS)
        for row in read_rows(medium_dir, "purchase_summary")
    }:
        if None not in purchase:
            timestamps_by_chain[purchase[:2]].append(purchase[3])
    for chain_key, timestamps in timestamps_by_chain.items():
        for expiry in reference_stacked_expiries(
            sorted(ts for ts in timestamps if ts < cutoff)
        )[-1:]:
            if 0 <= expiry - ms(cutoff) < 30 * DAY_MS:
                expiring.append(
                    (
                        *chain_key,
                        expiry,
                        not any(ms(cutoff) <= ms(ts) <= expiry for ts in timestamps),
                    )
                )
    scored_df = jobs.learned_lapse_risk(spark, medium_dir)

    assert_rows_equal(scored_df.drop("lapse_risk"), expiring)
    assert compute_roc_auc(records(scored_df), "lapsed", "lapse_risk") > 0.7
    purchases_df = filter_complete_purchases(
        read_table(spark, medium_dir, "purchase_summary")
    ).distinct()
    rescored_df = score_lapse_risk(
        purchases_df.filter(purchases_df["created_at"] < cutoff), cutoff
    )
    assert_rows_equal(
        rescored_df.drop("lapsed"), collect_tuples(scored_df.drop("lapsed"))
    )


@pytest.mark.parametrize(
    ("job", "column", "most"),
    [
        (jobs.learned_hourly_volume, "expected_rows", 1_000),
        (jobs.learned_faulty_loads, "fault_score", 1),
        (jobs.learned_lapse_risk, "lapse_risk", 1),
    ],
)
def test_model_scores_are_in_range_on_small_dataset(
    spark, data_root, job, column, most
):
    scores = [row[column] for row in records(job(spark, str(data_root / "sf0.001")))]
    assert scores and all(0 <= score <= most for score in scores)


@pytest.mark.parametrize("job", get_family_jobs("estimates").values())
def test_empty_tables_return_no_rows(spark, empty_dir, job):
    assert records(job(spark, empty_dir)) == []
