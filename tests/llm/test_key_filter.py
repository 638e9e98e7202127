import pytest

from assayer.llm.key_filter import BloomFilter
from assayer.llm.layout import sparse_join
from tests.support import assert_rows_equal, frame, collect_tuples


@pytest.mark.parametrize(
    ("max_words", "most_false_hits"), [(1 << 21, 0.01), (625, 0.2), (1, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_words, most_false_hits
):
    monkeypatch.setattr("assayer.llm.key_filter.MAX_WORDS", max_words)
    df = spark.range(-50_000, 50_000)
    bloom_filter = BloomFilter.of(df.filter("id % 10 = 0"), "id")
    accepted, rejected = (
        {key for [key] in collect_tuples(split_df)}
        for split_df in bloom_filter.split(df, "id")
    )
    assert (
        accepted >= set(range(-50_000, 50_000, 10))
        and rejected == set(range(-50_000, 50_000)) - accepted
    )
    assert (
        len(accepted) - 10_000 <= most_false_hits * 90_000
        and bloom_filter.table.count() <= max_words
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    "found", [[], [("1", 1), ("1", 2), ("7", None), (None, 3), ("unknown", 4)]]
)
def test_sparse_join_matches_regular_join(spark, monkeypatch, how, found):
    monkeypatch.setattr("assayer.llm.layout.MAX_BROADCAST_BYTES", -1)
    df = frame(
        spark,
        [(n // 100, str(n % 50) if n % 3 else None) for n in range(300)],
        "n int, key string",
    )
    lookup_df = frame(spark, found, "key string, value int")
    assert_rows_equal(
        sparse_join(df, lookup_df, "key", 16, how),
        collect_tuples(df.join(lookup_df, "key", how)),
    )
