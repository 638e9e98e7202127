"""Small synthetic input tables covering the edge cases that the schemas allow.

They include nulls in every nullable column, exact duplicates, ties, and timestamps before 1970 and on exact boundaries.
They are also skewed: one subscription, load, transaction, timestamp, case and test each cover about a third of the rows.
"""

import random
from datetime import datetime, timedelta

from tests.support import EPOCH, reference_stacked_expiries

HOT_USER = 7
HOT_PRODUCT = 1
HOT_ID = 64
HOT_LOAD = 3
START_TIME = EPOCH - timedelta(days=100)
HOT_KEY_TIMESTAMP = START_TIME + timedelta(days=120, microseconds=999)
TEST_CASE_NAMES = ["plain", "PLAIN", "plain ", 'say "a\\b"', "café", "café", "100%s"]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    purchases = _generate_purchases(rng)
    return {
        "purchase_summary": purchases,
        "payment_transaction": _generate_payments(rng, purchases),
        "load_log": _generate_load_log(rng),
        "purchase_history": _generate_purchase_histories(rng),
        "subscription_products": [
            (1, "Plan", 30, 499),
            (2, "plan ", 7, None),
            (3, None, 0, 1),
            (4, "", 2**62, 9),
        ],
        "test_suites": _generate_test_suites(rng),
        "test_case_rows": _generate_test_case_rows(rng),
        "test_run_history": _generate_run_history(rng),
        "scheduler_heartbeat": [
            (beat_id, _maybe_null(rng, _random_timestamp(rng))) for beat_id in range(30)
        ]
        * 2,
        "check_rules": _build_check_rules(),
    }


def split_into_arrival_batches(purchases: list[tuple], parts: int) -> list[list[tuple]]:
    """Split purchases into consecutive batches by `received_at`, without sorting or splitting ties."""
    times = sorted({row[5] for row in purchases})
    return [
        [row for row in purchases if times.index(row[5]) * parts // len(times) == part]
        for part in range(parts)
    ]


def _build_check_rules() -> list[tuple]:
    columns = ("transaction_id", "created_at")
    specs = [
        (kind, *columns, None)
        for kind in ("parity", "dependency", "unique", "order", "order", "Order", None)
    ]
    specs += [("min_rows", "gone", None, min_rows) for min_rows in (None, -1, 3)]
    specs += [
        ("dependency", "load_id", "load_id", None),
        ("parity", "user_id", None, None),
    ]
    rules = [
        (rule_id, None, kind, "purchase_summary", *params)
        for rule_id, (kind, *params) in enumerate(specs)
    ]
    return [*rules, (-1, "elsewhere: ", "unique", "load_log", "load_id", None, None)]


def _maybe_null(rng: random.Random, value, null_probability: float = 0.06):
    return None if rng.random() < null_probability else value


def _random_timestamp(rng: random.Random, offset_days: float | None = None) -> datetime:
    """Return a random timestamp, often snapped to midnight on a ten-day grid so purchases coincide with expiries."""
    days = rng.uniform(0, 400) if offset_days is None else offset_days
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, -1, 1, 999, 1_000]))
    return (
        START_TIME
        + timedelta(days=days // 10 * 10 if rng.random() < 0.4 else days)
        + jitter
    )


def _generate_purchases(rng: random.Random) -> list[tuple]:
    rows = []
    for txn_id in range(-70, 200):
        if rng.random() < 0.15:
            continue
        days = (txn_id + 70) * 1.5
        created = _random_timestamp(rng, None if rng.random() < 0.05 else days)
        is_hot = rng.random() < 0.4 and not 100 < txn_id < 150
        user, product = (
            (HOT_USER, HOT_PRODUCT)
            if is_hot
            else (rng.choice([-1, 2, 2**62 + 1]), rng.randint(1, 5))
        )
        stored_expiry = _maybe_null(rng, _random_timestamp(rng), 0.9)
        received = created + timedelta(hours=rng.choice([0, 0, 1, -1, 1.5, 2, 900]))
        fields = [
            _maybe_null(rng, value)
            for value in (user, product, stored_expiry, txn_id, created)
        ]
        rows += [(*fields, received, txn_id // 5)] * rng.choice([1, 1, 1, 1, 2])
        if rng.random() < 0.1:
            rows.append(
                (
                    2,
                    product,
                    None,
                    txn_id,
                    rng.choice([created, _random_timestamp(rng)]),
                    received,
                    txn_id // 5 + 9,
                )
            )
    rows += [
        (
            HOT_USER,
            HOT_PRODUCT,
            None,
            HOT_ID,
            HOT_KEY_TIMESTAMP,
            HOT_KEY_TIMESTAMP,
            HOT_LOAD,
        )
    ] * 90
    rows += [
        (
            rng.randint(1, 4),
            2,
            None,
            HOT_ID,
            _random_timestamp(rng),
            HOT_KEY_TIMESTAMP,
            HOT_LOAD,
        )
        for _ in range(40)
    ]
    rows += [
        (
            None,
            2,
            None,
            rng.randint(0, 500),
            HOT_KEY_TIMESTAMP,
            HOT_KEY_TIMESTAMP,
            HOT_LOAD,
        )
        for _ in range(40)
    ]
    rows += [(None, None, None, None, None, HOT_KEY_TIMESTAMP, 50)] * 3
    rng.shuffle(rows)
    return rows


def _generate_payments(rng: random.Random, purchases: list[tuple]) -> list[tuple]:
    statuses = ["captured"] * 6 + [
        "CAPTURED",
        "captured ",
        "declined",
        "Declined",
        "declİned",
        "refunded",
        None,
    ]
    charges = [
        (txn_id, user, product, created)
        for user, product, _, txn_id, created, *_ in purchases[:330]
    ]
    charges += [
        (rng.randint(-100, 600), 2, 1, _random_timestamp(rng)) for _ in range(60)
    ]
    return [
        (*row, 499, rng.choice(["USD", "usd", None]), rng.choice(statuses), None)
        for row in charges
    ]


def _generate_load_log(rng: random.Random) -> list[tuple]:
    parent_by_load = {
        load_id: load_id - 1 for load_id in range(-15, 56) if load_id != 30
    }
    parent_by_load |= {20: 22, 25: 25, 27: None, 28: 999} | {
        load_id: 60 for load_id in range(60, 100)
    }
    return [
        (
            load_id,
            parent_id,
            _maybe_null(rng, _random_timestamp(rng)),
            _maybe_null(rng, rng.randint(3, 7), 0.2),
            None,
            faulty,
        )
        for load_id, parent_id in parent_by_load.items()
        for faulty in [rng.choice([True, False, None])]
    ]


def _generate_purchase_histories(rng: random.Random) -> list[tuple]:
    def make_item() -> tuple | None:
        fields = (
            rng.randint(1, 3),
            rng.randint(1, 3),
            _random_timestamp(rng),
            rng.randint(-90, 60),
            _random_timestamp(rng),
        )
        return _maybe_null(
            rng, tuple(_maybe_null(rng, field, 0.15) for field in fields)
        )

    arrays = [None, [], [None], [(None,) * 5]] + [
        [make_item() for _ in range(n)] for n in [*range(1, 11), 16, 17, 33, 70]
    ]
    return [
        (i, START_TIME + timedelta(days=i % 3), items) for i, items in enumerate(arrays)
    ]


def _generate_test_suites(rng: random.Random) -> list[tuple]:
    test_lists = [
        TEST_CASE_NAMES,
        ["plain", "PLAIN", "plain"],
        None,
        [],
        ["plain", None, "gone"],
        ["gone", "plain"],
    ]
    test_lists += [rng.sample(TEST_CASE_NAMES, 3) for _ in range(4)]
    return [
        (suite_id, rng.choice(["nightly", None]), tests)
        for suite_id, tests in enumerate(test_lists)
    ]


def _generate_test_case_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for suite_id in range(9):
        for name in TEST_CASE_NAMES:
            num_rows = 150 if (suite_id, name) == (0, "plain") else rng.randint(1, 7)
            days, times = 0, []
            for _ in range(num_rows):
                days += rng.choice([0, 10, 30, 30, 30.5, 31, 70, 100, -20])
                times.append(_maybe_null(rng, _random_timestamp(rng, days)))
            offsets_us = rng.choice([[0], [0], [0, 0, 1, -86_400_000_000], [5]])
            for txn_id, (time, expiry) in enumerate(
                zip(times, reference_stacked_expiries(times))
            ):
                expected = EPOCH + timedelta(
                    milliseconds=expiry or 0, microseconds=rng.choice(offsets_us)
                )
                txn_id = _maybe_null(rng, txn_id - (rng.random() < 0.1))
                stored_expiry = _maybe_null(rng, START_TIME, 0.9)
                expected_or_null = _maybe_null(rng, expected, 0.2)
                rows.append(
                    (
                        len(rows) - 20,
                        suite_id,
                        name,
                        1,
                        1,
                        stored_expiry,
                        txn_id,
                        time,
                        expected_or_null,
                    )
                )
    rng.shuffle(rows)
    return rows


def _generate_run_history(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(300):
        suite_id, test_id = (
            (0, "hot")
            if rng.random() < 0.35
            else (rng.randint(0, 6), rng.choice(TEST_CASE_NAMES))
        )
        run_at = START_TIME + timedelta(
            days=rng.randint(0, 20 if test_id == "hot" else 1)
        )
        revision = rng.choice(["a1", "A1", "b2", None])
        rows += [
            (
                rng.randint(1, 3),
                suite_id,
                run_at,
                revision,
                test_id,
                rng.choice([True, False, False, None]),
            )
        ]
    return rows + rows[:20]
