from assayer.operators.gaps import find_id_gaps, find_outages
from assayer.operators.graphs import (
    find_nearest_marked_ancestor,
    find_one_to_one_conflicts,
)
from tests.support import assert_rows_equal, day, frame


def test_ancestor_search_handles_any_depth_and_terminates_on_cycles(spark):
    long_path = [(n, n - 1, n == 0) for n in range(70)]
    unmarked_cycles = [
        (100, 101, False),
        (101, 102, False),
        (102, 100, False),
        (103, 100, False),
        (104, 104, False),
    ]
    marked_cycle = [(200, 201, True), (201, 202, False), (202, 200, False)]
    parentless = [(300, None, False), (301, 999, False), (302, None, True)]
    nodes = frame(
        spark,
        long_path + unmarked_cycles + marked_cycle + parentless,
        "id bigint, up bigint, bad boolean",
    )
    expected = [(n, 0, n) for n in range(70)] + [
        (200, 200, 0),
        (201, 200, 2),
        (202, 200, 1),
        (302, 302, 0),
    ]
    assert_rows_equal(find_nearest_marked_ancestor(nodes, "id", "up", "bad"), expected)


def test_one_to_one_conflicts_are_grouped_by_connected_component(spark):
    long_chain = [(n, n + step) for n in range(100) for step in (0, 1)]
    balanced = [(500, 500), (500, 501), (501, 500), (501, 500)]
    many_to_one = [(600 + n, 600) for n in range(30)]
    one_to_many = [(700, 700), (700, 701)]
    non_conflicting = [(800, 800), (800, 800), (None, 800), (800, None)]
    df = frame(
        spark,
        long_chain + balanced + many_to_one + one_to_many + non_conflicting,
        "k bigint, v bigint",
    )
    expected = [
        (0, 0, 100, 101, 200),
        (500, 500, 2, 2, 3),
        (600, 600, 30, 1, 30),
        (700, 700, 1, 2, 2),
    ]
    assert_rows_equal(find_one_to_one_conflicts(df, "k", "v"), expected)


def test_id_gaps_across_bitmap_word_boundaries_zero_and_max_id(spark):
    max_id = 2**63 - 1
    df = frame(
        spark,
        [(n,) for n in (-65, -64, -1, 0, 63, 63, 64, 66, None, max_id)],
        "id bigint",
    )
    upstream = frame(
        spark,
        [(n,) for n in (-99, -63, -2, -2, 0, 65, None, max_id - 1, max_id)],
        "id bigint",
    )
    assert_rows_equal(
        find_id_gaps(df, upstream, "id"),
        [(-63, -2, 2), (1, 62, 0), (65, 65, 1), (67, max_id - 1, 1)],
    )


def test_finds_outage_spanning_multiple_years(spark):
    df = frame(
        spark,
        [(day(-800),), (day(0, hours=1),), (day(0, hours=2.9),), (day(0, hours=4),)],
        "at timestamp",
    )
    upstream = frame(
        spark,
        [(day(-900),), (day(-400),), (day(-400),), (day(0, hours=4),), (None,)],
        "at timestamp",
    )
    expected = [
        (day(-800, hours=1), day(0, hours=1), 800 * 24, 2),
        (day(0, hours=3), day(0, hours=4), 1, 0),
    ]
    assert_rows_equal(find_outages(df, upstream, "at"), expected)
