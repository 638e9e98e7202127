import random

import pyarrow as pa
import pytest

from assayer.llm import near_duplicates
from assayer.llm.near_duplicates import NearDuplicates
from assayer.llm.sketches import BottomKMinHash
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    reference_duplicate_groups,
    make_empty_docs,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_rows_equal, frame


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def test_edge_case_rows_and_similarity_threshold_boundary(spark):
    words = generate_text(404, seed=1).split()
    boundary_rows = [
        (20, " ".join(words)),
        (21, " ".join(words[:304])),
        (22, " ".join(words[101:])),
    ]
    duplicate_rows = [
        (23, " ONE\n"),
        (24, apply_random_edits(generate_text(30_000), 50, 1)),
        (None, "no id"),
        (None, "No id"),
    ]
    rows = [*EDGE_CASE_ROWS, *boundary_rows, *duplicate_rows]
    result = NearDuplicates.find(
        make_edge_case_docs(spark, "digest", "node", "row", "component_id", rows=rows)
    )
    expected = reference_duplicate_groups(rows)
    assert [row[2] for row in expected[-7:]] == [20, 20, 22, 3, 10, None, None]
    assert_rows_equal(result.assignments(), expected)
    deduplicated_df = result.survivors().select(
        "doc_id", "digest", "row", "component_id"
    )
    assert_rows_equal(
        deduplicated_df,
        [
            (doc_id, "mine", "mine", "mine")
            for doc_id in [*range(11), 3, None, 20, 22, None]
        ],
    )


def test_large_buckets_spanning_multiple_tiles_match_reference(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr("assayer.llm.layout.MAX_BROADCAST_BYTES", -1)
    base = generate_text(300, seed=1)
    passage = generate_text(90, seed=2)
    chain = [generate_text(200, seed=3)]
    for step in range(15):
        chain.append(apply_random_edits(chain[-1], 4, step))
    texts = [generate_text(40, seed=4)] * 80 + chain
    texts += [apply_random_edits(base, 3 + seed % 9, seed) for seed in range(70)]
    texts += [
        f"{passage} {generate_text(8 + seed % 40, 100 + seed)}" for seed in range(70)
    ]
    random.Random(5).shuffle(texts)
    rows = list(enumerate(texts))
    expected = reference_duplicate_groups(rows)
    assert 40 < sum(is_kept for *_, is_kept in expected) < 130
    assert_rows_equal(
        NearDuplicates.find(
            frame(spark, rows, DOCS_SCHEMA), tile_documents=24
        ).assignments(),
        expected,
    )


def test_templated_pages_avoid_pairwise_comparison_without_missing_duplicates(
    spark, monkeypatch
):
    template = " ".join(f"t{n}" for n in range(184))
    unique_word_counts = [45] * 300 + [30, 30, 31, 61]
    rows = [
        (n, " ".join([template, *(f"{n}_{pos}" for pos in range(size))]))
        for n, size in enumerate(unique_word_counts)
    ]
    rows += [(1000 + n, apply_random_edits(text, 1, n)) for n, text in rows[:50]]
    probe_counts = []
    original_remaining_tiles = near_duplicates._remaining_tiles

    def spy_remaining_tiles(members):
        tiles = original_remaining_tiles(members)
        probe_counts.append(tiles.filter("probes").select("node").distinct().count())
        return tiles

    monkeypatch.setattr(near_duplicates, "_remaining_tiles", spy_remaining_tiles)
    expected = reference_duplicate_groups(rows)
    assert [row[2] for row in expected[300:304]] == [300, 300, 302, 303]
    assert_rows_equal(
        NearDuplicates.find(frame(spark, rows, DOCS_SCHEMA)).assignments(), expected
    )
    assert probe_counts[0] < len(rows) / 10


def test_pairs_at_threshold_meet_required_sketch_overlap():
    texts = [
        " ".join(f"{seed}_{n}" for n in range(4 + size * seed))
        for seed in range(1, 300)
        for size in (3, 4)
    ]
    sketches = BottomKMinHash().sketch(pa.array(texts)).to_pylist()
    for subset, superset in zip(sketches[::2], sketches[1::2]):
        assert len({*subset["sketch"]} & {*superset["sketch"]}) >= max(
            subset["required"], superset["required"]
        )


def test_empty_input_and_invalid_threshold(spark):
    result = NearDuplicates.find(make_empty_docs(spark))
    assert_rows_equal(result.assignments(), [])
    assert_rows_equal(result.survivors(), [])
    with pytest.raises(ValueError):
        BottomKMinHash(percent=0)
