from assayer.llm import jobs
from assayer.llm.token_counts import LengthHistogram
from tests.llm.corpus import EDGE_CASE_ROWS, make_empty_docs, make_edge_case_docs
from tests.support import assert_rows_equal, frame, read_rows


def reference_length_profile(lengths: list[int]) -> list[tuple]:
    rows = []
    for limit in set(lengths):
        over_limit = [length for length in lengths if length > limit]
        retained_tokens = sum(min(length, limit) for length in lengths)
        cumulative_fraction = (len(lengths) - len(over_limit)) / len(lengths)
        rows.append(
            (
                limit,
                lengths.count(limit),
                len(over_limit),
                sum(over_limit),
                retained_tokens,
                cumulative_fraction,
                len(lengths),
                sum(lengths),
            )
        )
    return rows


def test_job_matches_reference(spark, data_root, library_ids):
    lengths = [
        len(library_ids(doc["text"]))
        for doc in read_rows(data_root / "sf0.001", "documents")
    ]
    assert_rows_equal(
        jobs.token_length_profile(spark, data_root / "sf0.001"),
        reference_length_profile(lengths),
    )


def test_histogram_includes_all_edge_case_rows(spark, codec, library_ids):
    histogram = LengthHistogram.of(
        codec.count_tokens(make_edge_case_docs(spark, "n_tokens", "n_docs"))
    )
    assert_rows_equal(
        histogram.profile(),
        reference_length_profile(
            [len(library_ids(text)) for _, text in EDGE_CASE_ROWS]
        ),
    )


def test_truncation_limits_and_quantiles_within_and_outside_observed_range(spark):
    histogram = LengthHistogram.of(
        frame(
            spark,
            [[n] for n in (2, 5, 5, 5, 7, 7, 300, 300, 600, 9000)],
            "n_tokens int",
        )
    )
    assert histogram.totals() == (10, 10_231)
    expected_truncation = [
        (0, 10, 0),
        (1, 10, 10),
        (5, 6, 47),
        (6, 6, 53),
        (512, 2, 1655),
        (10**6, 0, 10_231),
    ]
    assert_rows_equal(
        histogram.truncated([limit for limit, *_ in expected_truncation]),
        expected_truncation,
    )
    expected_quantiles = {0: 2, 0.1: 2, 0.11: 5, 0.4: 5, 0.5: 7, 0.9: 600, 1: 9000}
    assert_rows_equal(
        histogram.quantiles(list(expected_quantiles)), expected_quantiles.items()
    )


def test_empty_input(spark, codec):
    histogram = LengthHistogram.of(codec.count_tokens(make_empty_docs(spark)))
    assert_rows_equal(histogram.profile(), [])
    assert_rows_equal(histogram.quantiles([0.5]), [(0.5, None)])
    assert_rows_equal(histogram.truncated([8]), [(8, 0, 0)])
