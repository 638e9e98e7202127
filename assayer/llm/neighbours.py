"""Approximate nearest neighbour search by cosine similarity over learned partitions.

A ``Router`` is fitted on a bounded sample, and every vector is assigned to its most probable partition. A query probes
its most probable partitions, where candidates are ranked exactly. The number of probes is calibrated against
brute-force search at build time, so unclustered data increases run time instead of reducing recall.

Partitions with many vectors or queries are split into bounded tiles, so task size is independent of partition size.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayer.llm.batches import MEGABYTE, to_list_array, lengths_to_offsets
from assayer.llm.layout import sparse_join
from assayer.llm.routing import Router
from assayer.llm.storage import read_model, write_model
from assayer.llm.vectors import (
    vectors_to_matrix,
    is_finite_vector,
    get_most_common_length,
)
from assayer.plans.lineage import materialize
from assayer.plans.sizing import get_shuffle_task_count

MAX_EXAMPLES = 8192
MAX_PARTITIONS = 128
TARGET_RECALL = 0.97
CALIBRATION_QUERIES = 256
TILE_BYTES = 32 * MEGABYTE

_MIN_EXAMPLES_PER_PARTITION = 32
_MAX_SCORES_PER_BATCH = 1 << 21
# Well above the floating-point error of a matrix product.
_ROUNDING_TOLERANCE = 1e-12
_PAIRS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class PartitionIndex:
    """A vector index whose ``entries`` hold each ``vector``, its partition (``part``) and its sorted row ``ids``.

    ``recall_by_probes[p - 1]`` is the recall of the calibration queries when ``p`` partitions are probed.
    """

    entries: DataFrame
    length: int
    router: Router | None
    recall_by_probes: tuple[float, ...] = (1.0,)

    @classmethod
    def build(
        cls,
        df: DataFrame,
        k: int = 5,
        max_partitions: int = MAX_PARTITIONS,
        max_examples: int = MAX_EXAMPLES,
    ) -> Self:
        """Build an index from the ``vec_id`` and ``embedding`` columns, and measure recall at ``k``.

        The router is trained on at most ``max_examples`` distinct vectors, sampled by hash. The partition count is a
        power of two, with at least 32 examples per partition. Recall is measured on up to 256 held-out vectors, using
        a brute-force search of the whole index.

        A row is skipped, both here and as a query, if its id is null, or if its vector is null, empty or all zeros,
        contains a null, NaN or infinity, or does not have the most common length. Other columns are ignored.
        """
        valid_df = _filter_valid_vectors(df)
        length = get_most_common_length(valid_df, "vector")
        valid_df = valid_df.filter(F.array_size("vector") == length)
        if not length:
            return cls(
                valid_df.select(
                    F.lit(0).alias("part"), F.array("id").alias("ids"), "vector"
                ),
                0,
                None,
            )
        sample = _sample_vectors(valid_df, max_examples + CALIBRATION_QUERIES)
        num_held_out = min(CALIBRATION_QUERIES, len(sample) // 3)
        examples = _l2_normalize(
            vectors_to_matrix(sample["vector"][num_held_out:][:max_examples], length)
        )
        num_partitions = max(
            1, min(max_partitions, len(examples) // _MIN_EXAMPLES_PER_PARTITION)
        )
        router = Router.fit(examples, halvings=num_partitions.bit_length() - 1)
        index = cls(_build_index_entries(valid_df, router, length), length, router)
        return (
            replace(index, recall_by_probes=index._measure(sample[:num_held_out], k))
            if router.parts > 1
            else index
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load an index saved by ``write``. Searches read vectors only from the partitions they probe."""
        model = read_model(spark, f"{path}/model")
        router = model["router"] and Router.of_lists(**model["router"])
        entries = spark.read.schema(model["schema"]).parquet(f"{path}/entries")
        return cls(entries, model["length"], router, tuple(model["recall_by_probes"]))

    def write(self, path: str) -> None:
        """Save the index to a new directory, partitioned by ``part``. Spark splits skewed partitions across tasks."""
        self.entries.hint("rebalance", "part").write.partitionBy("part").parquet(
            f"{path}/entries"
        )
        model_params = {
            "router": self.router and asdict(self.router),
            "recall_by_probes": self.recall_by_probes,
        }
        metadata = {
            "schema": self.entries.schema.toNullable().toDDL(),
            "length": self.length,
        }
        # Write the model last so that a partially written index cannot be opened.
        write_model(self.entries.sparkSession, f"{path}/model", model_params | metadata)

    def extended(self, df: DataFrame, k: int = 5) -> Self:
        """Return the index with new rows appended using the existing router. An empty index is built from scratch.

        The new rows may differ from the router's training data, so recall is measured again on up to 256 of them and
        the lower value is kept. An id that is already indexed also keeps its existing vectors.
        """
        if self.router is None:
            return self.build(df, k)
        valid_df = _filter_valid_vectors(df).filter(
            F.array_size("vector") == self.length
        )
        index = replace(
            self,
            entries=self.entries.unionByName(
                _build_index_entries(valid_df, self.router, self.length)
            ),
        )
        return index._measured_again(valid_df, k)

    def without(self, removed_df: DataFrame, k: int = 5) -> Self:
        """Return the index without the vectors of each given ``vec_id``. Null, duplicate and unknown ids are allowed.

        The neighbours of the remaining rows may now be further away, so recall is measured again on those rows.
        """
        if self.router is None:
            return self
        removed_ids = materialize(
            removed_df.select(F.col("vec_id").cast("bigint").alias("id"))
            .dropna()
            .distinct()
        )
        remaining_df = sparse_join(self._rows(), removed_ids, "id", 16, "anti")
        index = replace(
            self, entries=_build_index_entries(remaining_df, self.router, self.length)
        )
        return index._measured_again(index._rows(), k)

    def calibrated_for(self, queries: DataFrame, k: int = 5) -> Self:
        """Return the index calibrated to also cover these ``queries`` and this ``k``, using up to 256 of the queries.

        Use this when the queries differ from the indexed rows, or need more neighbours than the index was built for.
        """
        return self._measured_again(
            _filter_valid_vectors(queries).filter(
                F.array_size("vector") == self.length
            ),
            k,
        )

    def probes_for(self, recall: float) -> int:
        """Return the minimum number of probes that reached ``recall`` on the calibration queries."""
        return min(
            int(np.searchsorted(self.recall_by_probes, recall)) + 1,
            len(self.recall_by_probes),
        )

    def search(
        self, queries: DataFrame, k: int = 5, probes: int | None = None
    ) -> DataFrame:
        """Return the top ``k`` matches per ``query_id``, with 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

        ``queries`` must have ``vec_id`` and ``embedding`` columns. By default, enough partitions are probed for a
        recall of 0.97, and always enough to return ``k`` rows if the index has them. A query never matches its own id,
        and ties go to the smaller id. Rows that share an id are deduplicated, keeping the best score. The result is
        empty if there are no queries or no entries.
        """
        if k < 1 or (probes is not None and probes < 1):
            raise ValueError("k and probes must be positive")
        if self.router is None:
            return _rank_top_k(
                queries.sparkSession.createDataFrame([], _PAIRS_SCHEMA), k
            )
        ids_by_partition = self.entries.select(
            "part", F.posexplode(F.slice("ids", 1, k + 1))
        ).groupBy("part")
        partition_stats = ids_by_partition.agg(
            F.count("*"), F.count_distinct("col")
        ).collect()
        row_counts, distinct_id_counts = (
            {row[0]: row[column] for row in partition_stats} for column in (1, 2)
        )
        routed_df = self._route(
            queries, probes or self.probes_for(TARGET_RECALL), k + 1, distinct_id_counts
        )
        query_counts = dict(routed_df.groupBy("part").count().collect())
        candidates = self._candidates(k).filter(F.col("part").isin(list(query_counts)))

        tile_rows = max(1, TILE_BYTES // (8 * self.length))
        entry_splits, query_splits = (
            self._pieces(counts, tile_rows) for counts in (row_counts, query_counts)
        )
        candidates = candidates.withColumn(
            "across", _hash_salt(entry_splits, "ids")
        ).withColumn("down", _explode_salts(query_splits))
        routed_df = routed_df.withColumn(
            "across", _explode_salts(entry_splits)
        ).withColumn("down", _hash_salt(query_splits, "id"))
        tile_keys = ("part", "across", "down")
        num_tasks = get_shuffle_task_count(queries.sparkSession)
        length = self.length
        left, right = (
            df.repartition(num_tasks, *tile_keys).groupBy(*tile_keys)
            for df in (routed_df, candidates)
        )

        def rerank(tile_queries: pa.Table, tile_entries: pa.Table) -> pa.Table:
            return _search_entries(tile_queries, tile_entries, length, k).drop_columns(
                "part"
            )

        return _rank_top_k(left.cogroup(right).applyInArrow(rerank, _PAIRS_SCHEMA), k)

    def _rows(self) -> DataFrame:
        return self.entries.select(F.explode("ids").alias("id"), "vector")

    def _measured_again(self, valid_df: DataFrame, k: int) -> Self:
        """Return the index with the lower of its current recall and the recall measured on a sample of ``valid_df``."""
        if len(self.recall_by_probes) == 1 or not len(
            sample := _sample_vectors(valid_df, CALIBRATION_QUERIES)
        ):
            return self
        return replace(
            self,
            recall_by_probes=tuple(
                map(min, self.recall_by_probes, self._measure(sample, k))
            ),
        )

    def _candidates(self, k: int) -> DataFrame:
        """Keep ``k + 1`` ids per entry, since only the first ``k`` besides the query's own can be in its top ``k``."""
        return self.entries.withColumn("ids", F.slice("ids", 1, k + 1))

    def _route(
        self,
        queries: DataFrame,
        probes: int,
        min_rows: int,
        partition_sizes: dict[int, int],
    ) -> DataFrame:
        """Return one row per query and partition to probe."""
        router, length = self.router, self.length
        rows_per_partition = np.array(
            [partition_sizes.get(partition, 0) for partition in range(router.parts)]
        )

        def select_partitions(vectors: pa.Array) -> pa.Array:
            ranked = router.ranked(_l2_normalize(vectors_to_matrix(vectors, length)))
            sizes = rows_per_partition[ranked]
            probe_mask = (sizes > 0) & (
                (np.arange(router.parts) < probes)
                | (sizes.cumsum(axis=1) - sizes < min_rows)
            )
            return to_list_array(
                ranked[probe_mask], lengths_to_offsets(probe_mask.sum(axis=1))
            )

        valid_df = _filter_valid_vectors(queries).filter(
            F.array_size("vector") == length
        )
        routed_df = materialize(
            valid_df.withColumn(
                "parts", F.arrow_udf(select_partitions, "array<int>")("vector")
            )
        )
        return routed_df.select("id", "vector", F.explode("parts").alias("part"))

    def _pieces(self, counts: dict[int, int], tile_rows: int) -> Column:
        """Return the number of splits needed for each row's partition, with ``tile_rows`` rows per split."""
        return F.lit(
            [
                -(-counts.get(partition, 1) // tile_rows)
                for partition in range(self.router.parts)
            ]
        )[F.col("part")]

    def _measure(self, queries: pa.Table, k: int) -> tuple[float, ...]:
        """Measure recall for each probe count, finding the true neighbours of a few queries in one brute-force scan."""
        length, queries = self.length, queries.take(np.arange(len(queries)))

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_entries(
                    queries, pa.table(batch), length, k
                ).to_batches()

        pairs = self._candidates(k).mapInArrow(
            search_batches, f"{_PAIRS_SCHEMA}, part int"
        )
        ground_truth = (
            pairs.withColumn("rank", F.row_number().over(_ranking_window()))
            .filter(F.col("rank") <= k)
            .toArrow()
        )
        partition_ranks = self.router.ranked(
            _l2_normalize(vectors_to_matrix(queries["vector"], length))
        ).argsort()
        probe_ranks = partition_ranks[
            pc.index_in(ground_truth["query_id"], queries["id"]).to_numpy(),
            ground_truth["part"].to_numpy(),
        ]
        return tuple(
            (
                np.bincount(probe_ranks, minlength=self.router.parts).cumsum()
                / max(len(probe_ranks), 1)
            ).tolist()
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors_df = df.select(
        F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").alias("vector")
    )
    return vectors_df.filter(
        F.col("id").isNotNull()
        & is_finite_vector("vector")
        & F.exists("vector", lambda x: x != 0)
    )


def _sample_vectors(valid_df: DataFrame, sample_size: int) -> pa.Table:
    """Return the distinct vectors with the smallest hashes, in hash order. Only the sampled vectors are shuffled."""
    hashed_df = valid_df.withColumn("draw", F.xxhash64("vector"))
    [max_hash] = (
        hashed_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(sample_size)
        .agg(F.max("draw"))
        .first()
    )
    sampled_df = (
        hashed_df.filter(F.col("draw") <= max_hash)
        .groupBy("draw")
        .agg(F.min(F.struct("id", "vector")).alias("row"))
    )
    return sampled_df.select("draw", "row.*").toArrow().sort_by("draw")


def _build_index_entries(valid_df: DataFrame, router: Router, length: int) -> DataFrame:
    schema = f"part int, ids array<bigint>, vector {valid_df.schema['vector'].dataType.simpleString()}"
    return materialize(
        valid_df.mapInArrow(partial(map, partial(_place, router, length)), schema)
    )


def _place(router: Router, length: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return a batch's distinct vectors with their partitions and ids, so duplicates are compared once per batch."""
    vectors = vectors_to_matrix(batch["vector"], length)
    _, first_indices, inverse = np.unique(
        vectors.view(f"V{8 * length}").ravel(), return_index=True, return_inverse=True
    )
    entry_indices, ids = np.unique(
        np.column_stack([inverse, batch["id"].to_numpy()]), axis=0
    ).T
    id_lists = to_list_array(
        np.ascontiguousarray(ids), lengths_to_offsets(np.bincount(entry_indices))
    )
    partitions = router.home(_l2_normalize(vectors[first_indices]))
    return pa.record_batch(
        {
            "part": partitions,
            "ids": id_lists,
            "vector": batch["vector"].take(first_indices),
        }
    )


def _search_entries(
    queries: pa.Table, entries: pa.Table, length: int, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest ids in ``entries``, excluding its own, with their scores and partitions."""
    entry_indices = pc.list_parent_indices(entries["ids"].combine_chunks()).to_numpy()
    ids = pc.list_flatten(entries["ids"]).to_numpy()
    id_order = np.argsort(ids, kind="stable")
    entry_indices = entry_indices[id_order]
    ids = ids[id_order]
    entry_vectors = _l2_normalize(vectors_to_matrix(entries["vector"], length))[
        entry_indices
    ]
    query_vectors = _l2_normalize(vectors_to_matrix(queries["vector"], length))
    query_ids = queries["id"].to_numpy()
    block_size = max(1, _MAX_SCORES_PER_BATCH // max(len(ids), 1))
    results = [(np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0))]
    for start in range(0, len(query_vectors) if len(ids) else 0, block_size):
        rows, columns, scores = _select_top_k(
            query_vectors[start : start + block_size],
            query_ids[start : start + block_size],
            entry_vectors,
            ids,
            k,
        )
        results.append((start + rows, columns, scores))
    rows, columns, scores = map(np.concatenate, zip(*results))
    partitions = entries["part"].to_numpy()[entry_indices[columns]]
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": ids[columns],
            "score": scores,
            "part": partitions,
        }
    )


def _select_top_k(
    query_vectors: np.ndarray,
    query_ids: np.ndarray,
    entry_vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows, columns and scores of the top ``k`` distinct ``ids`` per query. ``ids`` must be ascending.

    Rounding in a matrix product depends on a vector's position in the matrix. The product is therefore only used to
    shortlist candidates, which are rescored pairwise so that identical vectors tie exactly, even across tiles.
    """
    approx_scores = query_vectors @ entry_vectors.T
    approx_scores[query_ids[:, None] == ids] = -np.inf
    _, id_offsets = np.unique(ids, return_index=True)
    best_per_id = (
        approx_scores
        if len(id_offsets) == len(ids)
        else np.maximum.reduceat(approx_scores, id_offsets, axis=1)
    )
    kth = max(len(id_offsets) - k, 0)
    rows, columns = np.nonzero(
        approx_scores > np.partition(best_per_id, kth)[:, [kth]] - _ROUNDING_TOLERANCE
    )
    chunks = np.array_split(
        np.arange(len(rows)),
        len(rows) * query_vectors.shape[1] // _MAX_SCORES_PER_BATCH + 1,
    )
    scores = np.concatenate(
        [
            (query_vectors[rows[chunk]] * entry_vectors[columns[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )
    order = np.lexsort((columns, -scores, rows))
    _, first_indices = np.unique(
        rows[order] * len(ids) + np.searchsorted(ids, ids[columns[order]]),
        return_index=True,
    )
    order = order[np.sort(first_indices)]
    order = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k]
    return rows[order], columns[order], scores[order]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, first dividing by their largest magnitude to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _hash_salt(num_salts: Column, key_col: str) -> Column:
    return F.pmod(F.hash(key_col), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def _ranking_window() -> Window:
    return Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    best_scores = (
        pairs.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked_df = best_scores.select(
        "query_id",
        F.row_number().over(_ranking_window()).alias("rank"),
        "vec_id",
        "score",
    )
    return ranked_df.filter(F.col("rank") <= k)
