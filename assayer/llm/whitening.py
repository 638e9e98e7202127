"""PCA whitening of embeddings: project onto the principal components and scale each to unit variance.

Each task reduces its centred rows to one R factor by blockwise QR, and the factors are merged by tree reduction.
Only the final d x d factor (d = vector dimension) is collected to the driver, where ``bidiagonal`` computes its SVD.
A covariance matrix would square the condition number; using QR keeps low-variance components accurate.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from assayer.llm.bidiagonal import (
    EPSILON,
    bidiagonalize,
    right_singular_vectors,
    squared_singular_values,
)
from assayer.llm.storage import read_model, write_model
from assayer.llm.vectors import (
    vectors_to_matrix,
    matrix_to_vectors,
    is_finite_vector,
    get_most_common_length,
)
from assayer.plans.lineage import materialize
from assayer.sources.files import scratch_scope

FACTORS_PER_MERGE = 16


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening model. ``sums`` holds the per-dimension sums of the ``count`` vectors, exact for integers.

    ``variances`` are population variances in descending order, each with a unit column vector in ``directions``.
    ``total_variance`` and ``factor`` (the R factor of the centred vectors) also cover the dropped components.
    """

    count: int
    sums: tuple[int | float, ...]
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    factor: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, vector_col: str = "embedding", components: int | None = None
    ) -> Self:
        """Fit the top ``components`` principal components (default: all) on the valid vectors, including duplicates.

        A vector is invalid if it is null or empty, contains a null, NaN or infinity, or is not of the most common
        length. Zero-variance components cannot be scaled and are dropped, so empty input or identical vectors yield
        no components. Components with equal variance get an arbitrary orthonormal basis of their subspace. Signs are
        normalized so that each direction's largest-magnitude entry is positive.
        """
        finite_df = df.select(F.col(vector_col).alias("vector")).filter(
            is_finite_vector("vector")
        )
        dim = get_most_common_length(finite_df, "vector")
        valid_df = finite_df.filter(F.array_size("vector") == dim)
        count, sums = _compute_count_and_sums(valid_df)
        if not count:
            return cls(0, (), np.zeros(0), np.zeros((0, 0)), 0.0, np.zeros((0, 0)))
        mean = _compute_mean(count, sums)
        factor = _compute_augmented_r_factor(
            valid_df, dim, lambda vectors: vectors_to_matrix(vectors, dim) - mean
        )
        return cls._decompose(count, sums, factor[1:, 1:], components)

    @classmethod
    def _decompose(
        cls,
        count: int,
        sums: tuple[int | float, ...],
        factor: np.ndarray,
        components: int | None,
    ) -> Self:
        scale = np.abs(factor).max() or 1.0
        bidiagonal = bidiagonalize(factor / scale)
        eigenvalues = squared_singular_values(bidiagonal)
        variances = eigenvalues * scale**2 / count
        tolerance = EPSILON * max(
            8 * len(sums) * np.sqrt(variances[0]),
            np.abs(_compute_mean(count, sums)).max(),
        )
        top_indices = np.flatnonzero(np.sqrt(variances) > tolerance)[:components]
        directions = right_singular_vectors(bidiagonal, eigenvalues[top_indices])
        directions *= np.sign(
            directions[np.abs(directions).argmax(axis=0), top_indices]
        )
        return cls(
            count,
            sums,
            variances[top_indices],
            directions,
            float(variances.sum()),
            factor,
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load a model saved by ``write``. The round trip is bit-exact, so new rows project into the same space."""
        model_data = read_model(spark, path)
        sums = tuple(model_data["sums"])
        variances = np.array(model_data["variances"])
        directions = np.reshape(model_data["directions"], (len(sums), len(variances)))
        factor = np.reshape(model_data["factor"], (len(sums), len(sums)))
        return cls(
            model_data["count"],
            sums,
            variances,
            directions,
            model_data["total_variance"],
            factor,
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        write_model(spark, path, asdict(self))

    def merged(self, other: Self, components: int | None = None) -> Self:
        """Return the model for both training sets combined, without rescanning either, to allow incremental fitting.

        The two R factors are stacked with one extra row for the between-group scatter. An empty model contributes
        nothing. Raises ``ValueError`` if the vector dimensions differ.
        """
        if not (self.count and other.count):
            fitted = self if self.count else other
            return (
                self._decompose(fitted.count, fitted.sums, fitted.factor, components)
                if fitted.count
                else self
            )
        if len(self.sums) != len(other.sums):
            raise ValueError(
                f"cannot merge vectors of lengths {len(self.sums)} and {len(other.sums)}"
            )
        count = self.count + other.count
        sum_pairs = list(zip(self.sums, other.sums))
        scaled_mean_diff = np.array(
            [
                float(left * other.count - right * self.count)
                for left, right in sum_pairs
            ]
        )
        scatter_row = scaled_mean_diff / (self.count * other.count * count) ** 0.5
        factor = np.linalg.qr(
            np.vstack([self.factor, other.factor, scatter_row]), mode="r"
        )
        return self._decompose(count, tuple(map(sum, sum_pairs)), factor, components)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(self, df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add a ``whitened`` column with one element per component, or null for an invalid vector.

        An existing column of that name is replaced. No shuffle is required.
        """
        project = self._projection()
        valid_vector = F.when(self._is_usable(vector_col), F.col(vector_col))

        def whiten(vectors: pa.Array) -> pa.Array:
            not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
            return matrix_to_vectors(project(vectors)).take(
                pa.array(np.cumsum(not_null) - 1, mask=~not_null)
            )

        return df.withColumn(
            "whitened", F.arrow_udf(whiten, "array<double>")(valid_vector)
        )

    def identity_error(self, df: DataFrame, vector_col: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix.

        This measures numerical error on the training data and drift on new data. Returns 0 if there are no
        components or no valid rows. Requires one scan, and the whitened rows are never shuffled or collected.
        """
        if not (components := len(self.variances)):
            return 0.0
        valid_df = df.filter(self._is_usable(vector_col)).select(
            F.col(vector_col).alias("vector")
        )
        factor = _compute_augmented_r_factor(valid_df, components, self._projection())
        if not factor[0, 0]:
            return 0.0
        normalized_factor = factor[1:, 1:] / factor[0, 0]
        return float(
            np.abs(normalized_factor.T @ normalized_factor - np.eye(components)).max()
        )

    def _is_usable(self, vector_col: str) -> Column:
        return is_finite_vector(vector_col) & (
            F.array_size(vector_col) == len(self.sums)
        )

    def _projection(self) -> Callable[[pa.Array], np.ndarray]:
        return partial(
            _project,
            _compute_mean(self.count, self.sums),
            self.directions / np.sqrt(self.variances),
        )


def _compute_count_and_sums(vectors: DataFrame) -> tuple[int, tuple[int | float, ...]]:
    """Return the number of vectors and their per-dimension sums."""
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    total = F.sum(F.col("col").cast("decimal(28, 0)" if is_integral else "double"))
    dim_stats = sorted(
        vectors.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.count("*"), total)
        .collect()
    )
    return dim_stats[0][1] if dim_stats else 0, tuple(
        (int if is_integral else float)(row[2]) for row in dim_stats
    )


def _compute_mean(count: int, sums: tuple[int | float, ...]) -> np.ndarray:
    return np.array([total / count for total in sums])


def _compute_augmented_r_factor(
    vectors: DataFrame, dim: int, to_matrix: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Return the R factor of ``[1 | X]``, where X is the ``dim``-column output of ``to_matrix``; zeros for empty input.

    The column of ones absorbs any residual mean. The square of ``R[0, 0]`` is therefore the row count, and
    ``R[1:, 1:]`` is the R factor of the exactly centred rows.
    """
    width = dim + 1

    def serialize_factor(factor: np.ndarray) -> dict[str, pa.Array]:
        return {"factor": matrix_to_vectors(factor.reshape(1, -1))}

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((width, width))
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(batch.num_rows), to_matrix(batch["vector"])]
            )
            factor = np.linalg.qr(np.vstack([factor, augmented]), mode="r")
        if factor.any():
            yield pa.record_batch(serialize_factor(factor))

    def merge_factors(factors: pa.Table) -> pa.Table:
        stacked = vectors_to_matrix(
            factors.sort_by("block")["factor"], width * width
        ).reshape(-1, width)
        return pa.table(
            {
                "block": factors["parent"][:1],
                **serialize_factor(np.linalg.qr(stacked, mode="r")),
            }
        )

    with scratch_scope(vectors.sparkSession):
        partition_factors = vectors.mapInArrow(reduce_partition, "factor array<double>")
        factors = materialize(
            partition_factors.withColumn("block", F.spark_partition_id())
        )
        [max_block_id] = factors.agg(F.max("block")).first()
        while max_block_id:
            merge_groups = factors.withColumn(
                "parent", F.floor(F.col("block") / FACTORS_PER_MERGE)
            ).groupBy("parent")
            factors = merge_groups.applyInArrow(
                merge_factors, "block bigint, factor array<double>"
            )
            max_block_id //= FACTORS_PER_MERGE
        return (
            vectors_to_matrix(factors.toArrow()["factor"], width * width)
            .sum(axis=0)
            .reshape(width, width)
        )


def _project(mean: np.ndarray, weights: np.ndarray, vectors: pa.Array) -> np.ndarray:
    return (vectors_to_matrix(vectors, len(mean)) - mean) @ weights
