import re

import numpy as np
import pytest

from assayer.llm.jobs import nearest_embeddings
from assayer.llm.neighbours import PartitionIndex
from assayer.llm.routing import partition_graph, build_knn_graph
from tests.support import assert_rows_equal, frame, read_rows, collect_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def cosine_similarity(a, b) -> float:
    return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))


def reference_nearest_neighbours(
    rows: list[tuple], queries: list[tuple], k: int = 5
) -> list[tuple]:
    neighbours = []
    for query_id, query in dict(queries).items():
        scored = sorted(
            (-round(cosine_similarity(query, vector), 12), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        top_k = list(dict.fromkeys(vec_id for _, vec_id in scored))[:k]
        neighbours += [(query_id, rank, vec_id) for rank, vec_id in enumerate(top_k, 1)]
    return neighbours


def recall(results: list[tuple], ground_truth: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in results}
        & {(row[0], row[2]) for row in ground_truth}
    ) / len(ground_truth)


def generate_clustered_vectors(num_vectors: int, num_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(num_clusters, 16))[
        np.arange(num_vectors) % num_clusters
    ] + rng.normal(0, 0.2, (num_vectors, 16))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_job_reaches_90_percent_recall_with_exact_scores(spark, data_root, scale):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_rows(data_root / scale, "embeddings")
    }
    ground_truth = reference_nearest_neighbours(
        list(vectors.items()), [row for row in vectors.items() if row[0] % 50 == 0]
    )
    results = sorted(collect_tuples(nearest_embeddings(spark, str(data_root / scale))))
    assert [row[:2] for row in results] == sorted(row[:2] for row in ground_truth)
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        abs(score - cosine_similarity(vectors[query_id], vectors[neighbour_id])) < 1e-14
        for query_id, _, neighbour_id, score in results
    )
    assert recall(results, ground_truth) >= 0.9


def test_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(generate_clustered_vectors(1603, 16))
    partition_ids = partition_graph(graph, halvings=3)
    assert set(np.bincount(partition_ids)) == {200, 201}
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.03


def test_clustered_vectors_need_few_probes(spark):
    rows = list(enumerate(generate_clustered_vectors(4000, 61).tolist()))
    index = PartitionIndex.build(frame(spark, rows, VECTORS_SCHEMA), max_examples=2048)
    assert index.router.parts == 64 and index.probes_for(0.97) <= 4
    assert index.entries.selectExpr("sum(size(ids))").first()[0] == len(rows)
    results = collect_tuples(index.search(frame(spark, rows[::100], VECTORS_SCHEMA)))
    assert recall(results, reference_nearest_neighbours(rows, rows[::100])) >= 0.9


def test_exhaustive_search_with_small_tiles_is_exact_on_duplicates_ties_and_invalid_rows(
    spark, monkeypatch
):
    monkeypatch.setattr("assayer.llm.neighbours.TILE_BYTES", 8 * 16 * 20)
    points = generate_clustered_vectors(200, 5)
    rows = list(
        enumerate(
            [*points.tolist(), *[points[0].tolist()] * 100, (4 * points[0]).tolist()],
            -50,
        )
    )
    rows += [rows[1]] * 9 + [(rows[2][0], points[7].tolist())]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [1.0] * 15,
        *([bad_value, *[1.0] * 15] for bad_value in (None, float("nan"), float("inf"))),
    ]
    invalid_rows = [*enumerate(invalid_vectors, 1000), (None, points[0].tolist())]
    vectors_df = frame(
        spark,
        [(*row, "mine", "mine") for row in rows + invalid_rows],
        f"{VECTORS_SCHEMA}, part string, score string",
    )
    index = PartitionIndex.build(vectors_df)
    results_df = index.search(
        frame(spark, rows[::3] + rows[:1] + invalid_rows, VECTORS_SCHEMA),
        probes=index.router.parts,
    )
    assert_rows_equal(
        results_df.drop("score"), reference_nearest_neighbours(rows, rows[::3])
    )


def test_probes_more_partitions_when_first_has_fewer_than_k_rows(spark):
    vectors_df = frame(
        spark, enumerate(generate_clustered_vectors(200, 4).tolist()), VECTORS_SCHEMA
    )
    assert (
        PartitionIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id = 0"), k=120, probes=1)
        .count()
        == 120
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_index_smaller_than_k_returns_all_other_rows(spark, size):
    rows = [(vec_id, [1.0, float(vec_id)]) for vec_id in range(size)]
    vectors_df = frame(spark, rows, VECTORS_SCHEMA)
    index = PartitionIndex.build(vectors_df)
    assert_rows_equal(
        index.search(vectors_df).drop("score"), reference_nearest_neighbours(rows, rows)
    )
    assert_rows_equal(index.search(vectors_df.limit(0)), [])


def test_persisted_index_returns_same_results_and_prunes_partitions(
    spark, tmp_path, capsys
):
    vectors_df = frame(
        spark,
        list(enumerate(generate_clustered_vectors(600, 12).tolist())),
        VECTORS_SCHEMA,
    )
    index = PartitionIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id < 3")
    index.write(f"{tmp_path}/index")
    loaded_index = PartitionIndex.open(spark, f"{tmp_path}/index")
    results_df = loaded_index.search(queries_df)
    assert_rows_equal(results_df, collect_tuples(index.search(queries_df)))
    assert loaded_index.recall_by_probes == index.recall_by_probes
    results_df.explain()
    assert re.search(r"PartitionFilters: \[[^]]*part#", capsys.readouterr().out)


def test_appended_out_of_distribution_rows_are_found_with_more_probes(spark):
    existing = list(enumerate(generate_clustered_vectors(600, 12).tolist()))
    appended = np.random.default_rng(1).normal(size=(300, 16)).tolist()
    appended = list(enumerate(appended, 600))
    index = PartitionIndex.build(frame(spark, existing, VECTORS_SCHEMA))
    extended_index = index.extended(
        frame(spark, [*appended, (900, None), (901, [1.0])], VECTORS_SCHEMA)
    )
    results = collect_tuples(
        extended_index.search(frame(spark, appended[::10], VECTORS_SCHEMA))
    )
    assert (
        recall(
            results, reference_nearest_neighbours(existing + appended, appended[::10])
        )
        >= 0.9
    )
    assert extended_index.probes_for(0.97) > index.probes_for(0.97)
    assert (
        index.extended(frame(spark, [], VECTORS_SCHEMA)).recall_by_probes
        == index.recall_by_probes
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_search_excludes_deleted_rows_and_returns_remaining_duplicates(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("assayer.llm.layout.MAX_BROADCAST_BYTES", broadcast_bytes)
    points = generate_clustered_vectors(200, 5).tolist()
    rows = list(enumerate(points + points[:1] * 100))
    deleted_ids = {*range(1, 200, 2), *range(200, 290)}
    vectors_df = frame(spark, rows, VECTORS_SCHEMA)
    remaining_rows = [row for row in rows if row[0] not in deleted_ids]
    index = PartitionIndex.build(vectors_df).without(
        frame(spark, zip([*deleted_ids, 1, None, -7]), "vec_id bigint")
    )
    results_df = index.search(
        frame(spark, rows[::25], VECTORS_SCHEMA), probes=index.router.parts
    )
    assert_rows_equal(
        results_df.drop("score"),
        reference_nearest_neighbours(remaining_rows, rows[::25]),
    )
    assert_rows_equal(index.without(vectors_df).search(vectors_df), [])


def test_calibration_restores_recall_for_out_of_distribution_queries(spark):
    rows = list(enumerate(generate_clustered_vectors(1000, 31).tolist()))
    ood_queries = list(
        enumerate(np.random.default_rng(3).normal(size=(130, 16)).tolist(), 1000)
    )
    base_index = PartitionIndex.build(frame(spark, rows, VECTORS_SCHEMA))
    calibrated_index = base_index.calibrated_for(
        frame(spark, [*ood_queries[30:], (0, None)], VECTORS_SCHEMA), k=20
    )
    held_out_df = frame(spark, ood_queries[:30], VECTORS_SCHEMA)
    ground_truth = reference_nearest_neighbours(rows, ood_queries[:30], k=20)
    recall_before, recall_after = (
        recall(collect_tuples(index.search(held_out_df, k=20)), ground_truth)
        for index in (base_index, calibrated_index)
    )
    assert recall_before < 0.9 <= recall_after


def test_empty_index_can_be_persisted_and_extended(spark, tmp_path):
    PartitionIndex.build(frame(spark, [], VECTORS_SCHEMA)).write(f"{tmp_path}/index")
    vectors_df = frame(spark, [(1, [1.0, 0.0]), (2, [0.0, 1.0])], VECTORS_SCHEMA)
    results_df = (
        PartitionIndex.open(spark, f"{tmp_path}/index")
        .extended(vectors_df)
        .search(vectors_df)
    )
    assert_rows_equal(results_df, [(1, 1, 2, 0.0), (2, 1, 1, 0.0)])
