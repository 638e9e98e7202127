from functools import reduce

import numpy as np
import pytest

from assayer.llm.bidiagonal import (
    Bidiagonal,
    bidiagonalize,
    right_singular_vectors,
    squared_singular_values,
)
from assayer.llm.jobs import whitened_embeddings
from assayer.llm.whitening import WhiteningModel
from tests.support import assert_rows_equal, frame, read_rows, records

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, float("nan"), 2.0],
    [float("-inf"), 1.0, 2.0],
    [1.0, 2.0],
]


def make_matrix_with_singular_values(values, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    left, right = (
        np.linalg.qr(rng.normal(size=(len(values), len(values))))[0] for _ in range(2)
    )
    return left * values @ right


@pytest.mark.parametrize(
    "values",
    [
        pytest.param([2], id="single"),
        pytest.param(np.linspace(1, 2, 64), id="even"),
        pytest.param([1] * 20, id="all tied"),
        pytest.param([3] * 7 + [1] * 7 + [0] * 3, id="ties and zeros"),
        pytest.param(1 + 1e-14 * np.arange(9), id="almost tied"),
        pytest.param(np.logspace(0, -9, 12), id="graded"),
    ],
)
@pytest.mark.parametrize("seed", range(5))
def test_svd_is_accurate_to_double_precision(values, seed):
    matrix = (
        make_matrix_with_singular_values(values, seed)
        if seed
        else np.diag(np.array(values, float))
    )
    bidiagonal = bidiagonalize(matrix)
    squared_values = squared_singular_values(bidiagonal)
    assert np.sqrt(squared_values) == pytest.approx(
        sorted(values, reverse=True), abs=1e-13
    )
    positive = squared_values[squared_values > 1e-24]
    vectors = right_singular_vectors(bidiagonal, positive)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(positive)), abs=1e-13)
    assert matrix.T @ matrix @ vectors == pytest.approx(vectors * positive, abs=1e-11)


def test_tiny_singular_values_keep_their_relative_accuracy():
    diagonal = np.logspace(-60, 0, 13)
    squared_values = squared_singular_values(
        Bidiagonal(diagonal, diagonal[1:] / 3, np.eye(13))
    )
    assert np.log(squared_values).sum() == pytest.approx(
        np.log(diagonal**2).sum(), abs=1e-11
    )


def test_job_matches_dense_eigendecomposition(spark, data_root):
    input_rows = read_rows(data_root / "sf0.01", "embeddings")
    points = {
        row["vec_id"]: np.floor(64 * np.array(row["embedding"])).astype(int) + 1_000_000
        for row in input_rows
    }
    unique_points = np.unique(list(points.values()), axis=0)
    variances, directions = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(unique_points.T, bias=True))
    )
    directions = directions * np.sign(
        directions[np.abs(directions).argmax(axis=0), np.arange(len(variances))]
    )
    actual = records(whitened_embeddings(spark, str(data_root / "sf0.01")))
    actual_keys = sorted((row["vec_id"], row["component"]) for row in actual)
    assert actual_keys == [(n, c + 1) for n in sorted(points) for c in range(16)]
    mean = unique_points.mean(axis=0)
    sums = unique_points.sum(axis=0)
    for row in actual:
        point = points[row["vec_id"]]
        idx = row["component"] - 1
        assert (row["n"], row["deviation"]) == (
            len(unique_points),
            ((len(unique_points) * point - sums) ** 2).sum(),
        )
        assert (
            abs(
                row["whitened"]
                - (point - mean) @ directions[:, idx] / variances[idx] ** 0.5
            )
            < 1e-9
        )
        assert (
            abs(row["explained"] - variances[idx] / variances.sum()) < 1e-14
            and row["identity_error"] < 1e-12
        )


def test_variances_below_covariance_matrix_precision_survive_two_merges(spark):
    noise = np.random.default_rng(1).normal(size=(400, 4))
    scales = np.array([1, 1e-3, 1e-6, 1e-9])
    points = (
        np.linalg.qr(noise - noise.mean(axis=0))[0]
        * 20
        * scales
        @ make_matrix_with_singular_values([1] * 4)
        + 5
    )
    df = frame(spark, enumerate(points.tolist()), VECTORS_SCHEMA).repartition(20)
    model = WhiteningModel.fit(df)
    assert model.variances / scales**2 == pytest.approx(1, rel=1e-5)
    assert model.identity_error(df) < 1e-5


@pytest.mark.parametrize(("entry", "offset"), [("double", 0.5), ("bigint", 10**12)])
def test_merged_models_match_dense_decomposition_of_all_rows(spark, entry, offset):
    points = (
        np.random.default_rng(2).integers(-50, 50, (60, 4)) * [1, 2, 3, 4]
        + np.arange(60)[:, None]
    )
    batches = (points[:1], points[:0], points[1:25], points[25:])
    dfs = (
        frame(spark, zip((batch + offset).tolist()), f"embedding array<{entry}>")
        for batch in batches
    )
    models = [WhiteningModel.fit(df, components=1) for df in dfs]
    merged = reduce(WhiteningModel.merged, models)
    variances, directions = np.linalg.eigh(np.cov(points.T, bias=True))
    assert (merged.count, merged.sums) == (60, tuple((points + offset).sum(axis=0)))
    assert merged.variances == pytest.approx(variances[::-1], rel=1e-12)
    assert np.abs(merged.directions.T @ directions[:, ::-1]) == pytest.approx(
        np.eye(4), abs=1e-11
    )
    assert (
        models[1].merged(models[1]).count,
        len(models[1].merged(models[2], components=3).variances),
    ) == (0, 3)
    with pytest.raises(ValueError, match="lengths 4 and 1"):
        merged.merged(WhiteningModel.fit(frame(spark, [(1, [1.0])], VECTORS_SCHEMA)))


def test_drift_is_centered_on_mean_of_new_data(spark):
    train_points, new_points = np.random.default_rng(4).normal(size=(2, 50, 3))
    new_points = new_points * [1, 3, 1] + 1000
    model = WhiteningModel.fit(
        frame(spark, enumerate(train_points.tolist()), VECTORS_SCHEMA), components=2
    )
    covariance = np.cov(
        (new_points @ model.directions / np.sqrt(model.variances)).T, bias=True
    )
    drift = model.identity_error(
        frame(
            spark, enumerate([*new_points.tolist(), *INVALID_VECTORS]), VECTORS_SCHEMA
        )
    )
    assert drift == pytest.approx(np.abs(covariance - np.eye(2)).max(), rel=1e-10)
    assert (
        model.identity_error(frame(spark, enumerate(INVALID_VECTORS), VECTORS_SCHEMA))
        == 0
    )


def test_handles_invalid_vectors_duplicates_ties_and_column_name_collisions(spark):
    valid_vectors = [
        [1.0, 0.0, 7.0],
        [-1.0, 0.0, 7.0],
        [0.0, 1.0, 7.0],
        [0.0, -1.0, 7.0],
    ] * 2
    rows = [
        (None, vector, "mine", "mine") for vector in [*valid_vectors, *INVALID_VECTORS]
    ]
    df = frame(spark, rows, f"{VECTORS_SCHEMA}, vector string, whitened string")
    model = WhiteningModel.fit(df)
    assert (model.count, model.variances.tolist()) == (8, pytest.approx([0.5, 0.5]))
    actual = records(model.transform(df))
    assert [np.linalg.norm(row["whitened"]) for row in actual[:8]] == pytest.approx(
        [2**0.5] * 8
    )
    assert [(row["vector"], row["whitened"]) for row in actual[8:]] == [
        ("mine", None)
    ] * len(INVALID_VECTORS)
    assert model.identity_error(df) < 1e-14


@pytest.mark.parametrize(
    "vectors", [[], [None], [[0.1, 0.7]] * 3, [[1e30, 1.0], [1.0, 2.0]]]
)
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    df = frame(spark, enumerate(vectors), "vec_id bigint, embedding array<float>")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_rows_equal(whitened_embeddings(spark, str(tmp_path)), [])


@pytest.mark.parametrize(
    "vectors",
    [[], [[1.0, 2.0]] * 2, np.random.default_rng(0).normal(size=(30, 3)).tolist()],
)
def test_saved_model_round_trips_exactly(spark, tmp_path, vectors):
    fitted = WhiteningModel.fit(
        frame(spark, list(enumerate(vectors)), VECTORS_SCHEMA), components=2
    )
    fitted.write(spark, f"{tmp_path}/model")
    loaded = WhiteningModel.open(spark, f"{tmp_path}/model")
    assert all(
        np.array_equal(value, getattr(loaded, name))
        for name, value in vars(fitted).items()
    )
