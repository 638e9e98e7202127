"""Learn a partitioning of the unit sphere from a bounded sample of unit vectors.

The sample's k-nearest-neighbour graph is split into balanced partitions with few edges between them, and a small
classifier is trained to predict which partitions contain a vector's neighbours. See Dong, Indyk, Razenshteyn and
Wagner, "Learning space partitions for nearest neighbor search" (2020).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

GRAPH_DEGREE = 10

_GRAPH_BLOCK_ROWS = 256
_SMOOTHING_STEPS = 30
_REFINEMENT_ROUNDS = 8
_HIDDEN_UNITS = 128
_BATCH_SIZE = 256
_TRAINING_STEPS = 600


def build_knn_graph(points: np.ndarray, degree: int = GRAPH_DEGREE) -> np.ndarray:
    """Return the indices of each point's ``degree + 1`` nearest neighbours, including the point itself."""
    num_neighbours = min(degree + 1, len(points))
    blocks = (
        points[start : start + _GRAPH_BLOCK_ROWS]
        for start in range(0, len(points), _GRAPH_BLOCK_ROWS)
    )
    return np.vstack(
        [
            np.argpartition(block @ points.T, -num_neighbours)[
                :, -num_neighbours:
            ].copy()
            for block in blocks
        ]
    )


def partition_graph(graph: np.ndarray, halvings: int) -> np.ndarray:
    """Assign each point to one of ``2 ** halvings`` partitions, whose sizes differ by at most one.

    Each round bisects all partitions at once. Random noise is smoothed along a partition's internal edges until only
    its slowest-decaying mode remains, then split at the median. The split is refined by smoothing the side labels and
    splitting again, which swaps misassigned points.
    """
    num_points = len(graph)
    rng = np.random.default_rng(0)
    sources = np.repeat(np.arange(num_points), graph.shape[1])
    edges = np.array(
        [
            np.r_[sources, graph.ravel(), np.arange(num_points)],
            np.r_[graph.ravel(), sources, np.arange(num_points)],
        ]
    )
    partitions = np.zeros(num_points, np.intp)
    for _ in range(halvings):
        edges = edges[:, partitions[edges[0]] == partitions[edges[1]]]
        is_upper = _is_in_upper_half(
            partitions, _smooth(rng.normal(size=num_points), edges, _SMOOTHING_STEPS)
        )
        for _ in range(_REFINEMENT_ROUNDS):
            is_upper = _is_in_upper_half(partitions, _smooth(is_upper, edges, 2))
        partitions = 2 * partitions + is_upper
    return partitions


def _smooth(values: np.ndarray, edges: np.ndarray, steps: int) -> np.ndarray:
    degrees = np.bincount(edges[0])
    for _ in range(steps):
        values = np.bincount(edges[0], values[edges[1]]) / degrees
    return values


def _is_in_upper_half(partitions: np.ndarray, values: np.ndarray) -> np.ndarray:
    sizes = np.bincount(partitions)
    ranks = np.lexsort((values, partitions)).argsort()
    return ranks >= (sizes.cumsum() - sizes // 2)[partitions]


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer that maps unit vectors to partitions."""

    centre: np.ndarray
    spread: float
    layers: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls, points: np.ndarray, halvings: int, learning_rate: float = 0.01
    ) -> Self:
        """Partition the points, then train with Adam to predict the fraction of their neighbours in each partition."""
        points = points.astype(np.float32)
        rng = np.random.default_rng(0)
        num_partitions = 1 << halvings
        graph = build_knn_graph(points)
        neighbour_partitions = partition_graph(graph, halvings)[graph]
        shapes = [
            (points.shape[1], _HIDDEN_UNITS),
            (_HIDDEN_UNITS,),
            (_HIDDEN_UNITS, num_partitions),
            (num_partitions,),
        ]
        layers = tuple(
            rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
            for shape in shapes
        )
        router = cls(
            points.mean(axis=0),
            float(np.sqrt(points.var(axis=0).mean())) or 1.0,
            layers,
        )
        moments = [(np.zeros_like(layer), np.zeros_like(layer)) for layer in layers]
        for step in range(1, _TRAINING_STEPS):
            batch = rng.integers(len(points), size=_BATCH_SIZE)
            targets = np.zeros((_BATCH_SIZE, num_partitions), np.float32)
            np.add.at(
                targets,
                (np.arange(_BATCH_SIZE)[:, None], neighbour_partitions[batch]),
                1 / graph.shape[1],
            )
            step_size = (
                learning_rate
                * (1 - step / _TRAINING_STEPS)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for layer, gradient, (first_moment, second_moment) in zip(
                layers, router._gradients(points[batch], targets), moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return router

    @classmethod
    def of_lists(cls, centre: list, spread: float, layers: list[list]) -> Self:
        """Restore a fitted router whose arrays were serialized as lists."""
        return cls(
            np.array(centre, np.float32),
            spread,
            tuple(np.array(layer, np.float32) for layer in layers),
        )

    @property
    def parts(self) -> int:
        """The number of partitions."""
        return len(self.layers[-1])

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each point."""
        return self._forward(points)[-1].argmax(axis=1).astype(np.int32)

    def ranked(self, points: np.ndarray) -> np.ndarray:
        """Return all partitions for each point, sorted by descending probability."""
        return np.argsort(-self._forward(points)[-1], kind="stable").astype(np.int32)

    def _forward(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights, bias, output_weights, output_bias = self.layers
        inputs = (points - self.centre) / self.spread
        hidden = np.maximum(inputs @ weights + bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def _gradients(
        self, points: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradient of the mean cross-entropy loss for each array in ``layers``."""
        inputs, hidden, logits = self._forward(points)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets) / len(
            points
        )
        hidden_error = error @ self.layers[2].T * (hidden > 0)
        return (
            inputs.T @ hidden_error,
            hidden_error.sum(axis=0),
            hidden.T @ error,
            error.sum(axis=0),
        )
