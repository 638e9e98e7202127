import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from assayer.llm import jobs
from assayer.llm.sharding import (
    assign_shards,
    build_exact_duplicate_edges,
    compute_move_quotas,
    write_shards,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    make_empty_docs,
    make_edge_case_docs,
)
from tests.support import assert_rows_equal, frame, read_rows, records


def collect_and_assert_balanced(sharded_df, shards: int) -> list[dict]:
    """Collect the rows, asserting that shards are balanced and their slots are contiguous."""
    rows = records(sharded_df)
    slots = {shard: [] for shard in range(shards)}
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    return rows


def scrambled(node: int, *shards: int) -> int:
    """Compute Spark's ``xxhash64`` of the shard ids and node id, used for all tie-breaking."""
    state = 42
    for value in (
        *(struct.pack("<i", shard) for shard in shards),
        struct.pack("<q", node),
    ):
        state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def reference_shard_assignments(
    num_docs: int, edges: list[tuple[int, int]], shards: int, passes: int
) -> list[tuple[int, int, int]]:
    """Return (doc_id, shard, slot) for each id in ``range(num_docs)`` using pure-Python label propagation."""
    neighbours = defaultdict(set)
    hash_order = sorted(range(num_docs), key=scrambled)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    shard_by_node = {
        node: rank % shards
        for rank, node in enumerate(node for node in hash_order if node in neighbours)
    }

    def get_remaining_capacity() -> list[int]:
        return [
            len(range(shard, num_docs, shards))
            - list(shard_by_node.values()).count(shard)
            for shard in range(shards)
        ]

    for pass_index in range(passes):
        queues = defaultdict(list)
        for node, shard in shard_by_node.items():
            neighbours_by_shard = [
                [
                    neighbour
                    for neighbour in neighbours[node]
                    if shard_by_node[neighbour] == candidate
                ]
                for candidate in range(shards)
            ]
            eligible_shards = [
                candidate
                for candidate in range(shards)
                if any(
                    (neighbour > node) == pass_index % 2
                    for neighbour in neighbours_by_shard[candidate]
                )
            ]
            target = max(
                eligible_shards,
                key=lambda candidate: (
                    len(neighbours_by_shard[candidate]),
                    max(map(scrambled, neighbours_by_shard[candidate])),
                ),
                default=shard,
            )
            if (
                gain := len(neighbours_by_shard[target])
                - len(neighbours_by_shard[shard])
            ) > 0:
                queues[shard, target].append(
                    (-gain.bit_length(), scrambled(node, shard, target), node)
                )
        for shard_pair, quota in compute_move_quotas(
            {shard_pair: len(queue) for shard_pair, queue in queues.items()},
            get_remaining_capacity(),
        ).items():
            shard_by_node |= {
                node: shard_pair[1] for *_, node in sorted(queues[shard_pair])[:quota]
            }
    free_slots = [
        shard
        for shard, capacity in enumerate(get_remaining_capacity())
        for _ in range(capacity)
    ]
    shard_by_node |= zip(
        [node for node in hash_order if node not in shard_by_node], free_slots
    )
    members = [
        sorted(
            (scrambled(node, shard), node)
            for node in shard_by_node
            if shard_by_node[node] == shard
        )
        for shard in range(shards)
    ]
    return [
        (node, shard, slot)
        for shard in range(shards)
        for slot, (_, node) in enumerate(members[shard])
    ]


def test_shard_and_slot_assignments_match_reference(spark):
    cliques = [
        pair
        for start in range(0, 50, 5)
        for pair in combinations(range(start, start + 5), 2)
    ]
    edges = [
        *cliques,
        *((50, leaf) for leaf in range(51, 85)),
        *((node, node + 1) for node in range(85, 95)),
        (4, 50),
    ]
    sharded_df = assign_shards(
        spark.range(103).toDF("doc_id"),
        frame(spark, edges, "a bigint, b bigint"),
        4,
        passes=3,
    )
    assert_rows_equal(sharded_df, reference_shard_assignments(103, edges, 4, passes=3))


def test_job_colocates_exact_duplicates(spark, data_root):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_rows(data_root / "sf0.01", "documents")
    }
    rows = collect_and_assert_balanced(
        jobs.balanced_shards(spark, data_root / "sf0.01"), 24
    )
    shards_by_text = defaultdict(set)
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text) + 8,
            zlib.crc32(text),
            "rows",
        )
        shards_by_text[text].add(row["shard"])
    assert max(map(len, shards_by_text.values())) == 1


def test_skewed_duplicate_group_fills_shard_without_exceeding_capacity(spark, tmp_path):
    docs = frame(
        spark,
        [(n, "copied" if n % 3 == 0 else str(n)) for n in range(600)],
        DOCS_SCHEMA,
    )
    sharded_df = assign_shards(docs, build_exact_duplicate_edges(docs), 6)
    assert (
        max(
            Counter(
                row["shard"]
                for row in collect_and_assert_balanced(sharded_df, 6)
                if row["text"] == "copied"
            ).values()
        )
        == 100
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/shards/shard=2").select("slot"),
        [[slot] for slot in range(100)],
    )


def test_full_shards_swap_documents_to_reduce_edge_cut(spark):
    edges = [
        pair
        for start in range(0, 120, 6)
        for pair in combinations(range(start, start + 6), 2)
    ]
    sharded_df = assign_shards(
        spark.range(120).toDF("doc_id"),
        frame(spark, edges, "a bigint, b bigint"),
        4,
        passes=4,
    )
    shard_by_doc = {
        row["doc_id"]: row["shard"]
        for row in collect_and_assert_balanced(sharded_df, 4)
    }
    # Random assignment would cut 75% of the edges.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < len(edges) / 3


def test_assigns_slots_to_edge_case_rows_despite_invalid_edges(spark):
    edges_df = frame(
        spark,
        [(1, 2), (1, 2), (3, 4), (5, 5), (None, 6), (7, 999)],
        "a bigint, b bigint",
    )
    rows = collect_and_assert_balanced(
        assign_shards(
            make_edge_case_docs(spark, "shard", "node", "row", "number"), edges_df, 4
        ),
        4,
    )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert {
        row[name] for row in rows for name in ("node", "row", "number", "odd.name")
    } == {"mine"}
    assert len({row["shard"] for row in rows if row["doc_id"] in (1, 2)}) == 1


def test_empty_input_and_invalid_shard_count(spark):
    edges_df = build_exact_duplicate_edges(make_empty_docs(spark))
    assert_rows_equal(assign_shards(make_empty_docs(spark), edges_df, 3), [])
    with pytest.raises(ValueError):
        assign_shards(make_empty_docs(spark), edges_df, 0)


@given(
    st.dictionaries(
        st.permutations(range(4)).map(lambda shards: tuple(shards[:2])),
        st.integers(1, 9),
    ),
    st.lists(st.integers(0, 5), min_size=4, max_size=4),
)
def test_move_quotas_never_exceed_shard_capacity(requested_moves, remaining_capacity):
    net_inflow = Counter()
    for (source, target), quota in compute_move_quotas(
        requested_moves, remaining_capacity
    ).items():
        assert 0 < quota <= requested_moves[source, target]
        net_inflow.update({target: quota, source: -quota})
    assert all(net_inflow[shard] <= remaining_capacity[shard] for shard in range(4))


def test_duplicate_edges_link_null_empty_and_long_texts_to_first_occurrence(spark):
    rows = list(enumerate([text for _, text in EDGE_CASE_ROWS] * 2))
    texts = [text or "" for _, text in rows]
    expected = [
        (texts.index(text), doc_id)
        for doc_id, text in enumerate(texts)
        if texts.index(text) != doc_id
    ]
    assert_rows_equal(
        build_exact_duplicate_edges(
            make_edge_case_docs(spark, "digest", "a", rows=rows)
        ),
        expected,
    )
