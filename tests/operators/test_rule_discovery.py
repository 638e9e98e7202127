from collections import Counter
from itertools import product
from random import Random

from assayer.operators.rule_discovery import to_check_rules, measure_candidate_rules
from assayer.plans.lineage import snapshot_on_driver
from assayer.sources.schemas import TABLE_SCHEMAS
from tests.support import assert_rows_equal, day, frame, rows_written


def test_suggests_rules_with_at_most_five_percent_violations(spark):
    rows = [(n, day(n), "text") for n in range(19)] + [
        (18, day(3), None),
        (None, day(3), None),
    ]
    metrics = snapshot_on_driver(
        measure_candidate_rules(
            {"t": frame(spark, rows, "id int, at timestamp, note string")}
        )
    )
    assert_rows_equal(
        metrics.drop("rule_id", "target_table"),
        [
            ("unique", "id", None, 20, 1, True),
            ("unique", "at", None, 21, 2, False),
            ("dependency", "id", "at", 20, 1, True),
            ("dependency", "at", "id", 20, 1, True),
            ("order", "id", "at", 20, 1, True),
            ("order", "at", "id", 20, 14, False),
        ],
    )
    rules = to_check_rules(metrics)
    assert rules.dtypes == frame(spark, [], TABLE_SCHEMAS["check_rules"]).dtypes
    assert rules.select("rule_id").distinct().count() == 4


def reference_rule_metrics(rows: list[dict]):
    for a, b in product(rows[0], repeat=2):
        pairs = [(row[a], row[b]) for row in rows if None not in (row[a], row[b])]
        mode_counts = {
            x: count for (x, _), count in reversed(Counter(pairs).most_common())
        }
        if a == b:
            yield "unique", a, None, len(pairs), len(pairs) - len(mode_counts)
        else:
            yield "dependency", a, b, len(pairs), len(pairs) - sum(mode_counts.values())
            yield "order", a, b, len(pairs), sum(
                any(u < x and v > y for u, v in pairs) for x, y in pairs
            )


def test_counts_are_exact_without_exploding_rows_per_column_pair(spark, tiny_slices):
    rng = Random(1)
    rows = [
        {
            "id": n - (n % 25 == 0),
            "nearly_sorted": None if n % 7 == 0 else n + rng.randrange(6),
            "hot": rng.choice([5, 5, None, rng.randrange(40)]),
            "extreme": {3: -(2**63), 90: -(2**63), 500: 2**63 - 1}.get(
                n, rng.randrange(2_000)
            ),
            "missing": None,
        }
        for n in range(600)
    ]
    rows += rows[::20]
    df = frame(spark, rows, ", ".join(f"{name} bigint" for name in rows[0]))
    with rows_written() as write_counts:
        metrics = measure_candidate_rules({"t": df})
    assert_rows_equal(
        metrics.drop("rule_id", "target_table", "suggested"),
        reference_rule_metrics(rows),
    )
    assert 0 < sum(write_counts) < 2 * len(rows)


def test_handles_table_with_no_duplicate_values(spark):
    rows = [{"a": 1, "b": 2}, {"a": 2, "b": 1}]
    metrics = measure_candidate_rules({"t": frame(spark, rows, "a int, b int")})
    assert_rows_equal(
        metrics.drop("rule_id", "target_table", "suggested"),
        reference_rule_metrics(rows),
    )
