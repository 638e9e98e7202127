"""Balanced label propagation that co-locates linked documents in equal-sized shards, using only built-in functions.

Linked documents are initially assigned round-robin. Each pass joins every document to its neighbours' shards and
proposes a move to the shard that holds most of them. A quota per shard pair accepts as many moves as fit, highest gain
first. Unlinked documents do not affect the edge cut, so they fill the remaining capacity at the end.

Only counts per shard and per shard pair are collected to the driver, and no task sorts a whole shard.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.llm.columns import text_digest
from assayer.llm.layout import salted_join, with_exclusive_prefix_sums
from assayer.plans.lineage import materialize, materialize_in_scope
from assayer.plans.sizing import get_shuffle_task_count

# Limits the size of the quota table, which has one row per shard pair and is collected and broadcast.
MAX_SHARDS = 1024

ShardPair = tuple[int, int]


def build_exact_duplicate_edges(docs: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` from each text's smallest ``doc_id`` to its duplicates: one per duplicate, not per pair.

    Texts of any length are compared by digest, and a null text is treated as empty.
    """
    digests = materialize(docs.select("doc_id", text_digest().alias("digest")))
    canonical_docs = digests.groupBy("digest").agg(
        F.min("doc_id").alias("a"), F.count("*").alias("copies")
    )
    duplicates = salted_join(
        digests, canonical_docs.filter(F.col("copies") > 1), "digest", "doc_id"
    )
    return duplicates.select("a", F.col("doc_id").alias("b")).filter(
        F.col("a") != F.col("b")
    )


def assign_shards(
    docs: DataFrame, edges: DataFrame, shards: int, passes: int = 8
) -> DataFrame:
    """Add a 0-based ``shard`` and a consecutive 0-based ``slot`` within it. Shard sizes differ by at most one row.

    ``edges`` links the ``doc_id`` values in columns ``a`` and ``b``. Propagation stops after ``passes`` iterations, or
    earlier if no document can move. A connected component larger than a shard fills one and overflows into others.
    The result depends only on ids and edges, not on input partitioning. All columns of ``docs`` are shuffled, so drop
    any that are not needed first.

    Rows with a null or duplicate id are treated as unlinked, and each gets its own slot. Duplicate edges count once,
    and edges to null or unknown ids are ignored. Empty input gives empty output. Input columns named ``shard`` or
    ``slot`` are replaced.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    keyed_docs = docs.drop("shard", "slot").select(
        F.col("doc_id").alias("node"), F.struct("*").alias("row")
    )
    sharded_df = materialize_in_scope(
        docs.sparkSession,
        lambda: _place(materialize(keyed_docs), edges, shards, passes),
    )
    return _with_row_numbers(sharded_df, ["shard"]).select(
        "row.*", "shard", F.col("number").alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one ``shard=<n>`` directory per shard under a new ``path``. Files sorted by name are in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def compute_move_quotas(
    move_counts: Mapping[ShardPair, int], free_capacity: Sequence[int]
) -> dict[ShardPair, int]:
    """Return how many documents may move for each ``(source, target)`` pair without exceeding ``free_capacity``.

    Moves in opposite directions are matched as swaps, which need no capacity. Each remaining move uses capacity in
    its target shard and frees capacity in its source shard.
    """
    quotas = {
        pair: min(count, move_counts.get(pair[::-1], 0))
        for pair, count in move_counts.items()
    }
    free_capacity = list(free_capacity)
    for pair in sorted(move_counts):
        source, target = pair
        extra_moves = min(move_counts[pair] - quotas[pair], free_capacity[target])
        quotas[pair] += extra_moves
        free_capacity[target] -= extra_moves
        free_capacity[source] += extra_moves
    return {pair: quota for pair, quota in quotas.items() if quota}


def _place(
    keyed_docs: DataFrame, edges: DataFrame, num_shards: int, passes: int
) -> DataFrame:
    """Assign linked rows a ``shard`` by label propagation, then fill the remaining capacity with the other rows."""
    capacities = _balanced_shard_sizes(keyed_docs.count(), num_shards)
    symmetric_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    adjacency = materialize(
        symmetric_edges.filter(F.col("node") != F.col("neighbour")).distinct()
    )
    unique_nodes = keyed_docs.groupBy("node").count().filter(F.col("count") == 1)
    linked_nodes = materialize(
        unique_nodes.join(adjacency.select("node").distinct(), "node").select("node")
    )
    labels, loads = _propagate_labels(linked_nodes, adjacency, capacities, passes)

    labelled_df = materialize(keyed_docs.join(labels, "node", "left"))
    end_offsets = F.lit(
        list(accumulate(capacity - load for capacity, load in zip(capacities, loads)))
    )
    unlinked_df = _with_row_numbers(
        labelled_df.filter(F.col("shard").isNull()), []
    ).select(
        "node",
        "row",
        F.size(F.filter(end_offsets, lambda end: end <= F.col("number"))).alias(
            "shard"
        ),
    )
    return labelled_df.filter(F.col("shard").isNotNull()).unionByName(unlinked_df)


def _propagate_labels(
    nodes: DataFrame, adjacency: DataFrame, capacities: list[int], passes: int
) -> tuple[DataFrame, list[int]]:
    """Return the ``shard`` of each linked ``node`` and the number of nodes in each shard."""
    num_shards = len(capacities)
    labels = materialize(
        _with_row_numbers(nodes, []).select(
            "node", (F.col("number") % num_shards).cast("int").alias("shard")
        )
    )
    loads = _balanced_shard_sizes(labels.count(), num_shards)
    idle_passes = 0
    for pass_index in range(passes):
        proposed_moves = materialize(
            _propose_moves(labels, adjacency, follow_smaller=pass_index % 2 == 0)
        )
        move_counts = {
            (source, target): n
            for source, target, n in proposed_moves.groupBy("shard", "target")
            .count()
            .collect()
        }
        quotas = compute_move_quotas(
            move_counts, [capacity - load for capacity, load in zip(capacities, loads)]
        )
        idle_passes = 0 if quotas else idle_passes + 1
        if idle_passes == 2:
            break
        if quotas:
            labels_with_moves = labels.join(
                _select_moves_within_quota(proposed_moves, quotas), "node", "left"
            )
            labels = materialize(
                labels_with_moves.select(
                    "node", F.coalesce("target", "shard").alias("shard")
                )
            )
        for (source, target), quota in quotas.items():
            loads[source] -= quota
            loads[target] += quota
    return labels, loads


def _propose_moves(
    labels: DataFrame, adjacency: DataFrame, follow_smaller: bool
) -> DataFrame:
    """Return the nodes that would have ``gain`` more co-located neighbours after moving to shard ``target``.

    Passes alternate between moving towards neighbours with smaller and with larger ids, so that two linked documents
    do not simply swap shards.
    """
    is_eligible = (
        F.col("neighbour") < F.col("node")
        if follow_smaller
        else F.col("neighbour") > F.col("node")
    )
    candidate = F.struct("neighbours", "tiebreak", "target")
    return (
        salted_join(adjacency, labels.toDF("neighbour", "target"), "neighbour", "node")
        .groupBy("node", "target")
        .agg(
            F.count("*").alias("neighbours"),
            F.bool_or(is_eligible).alias("leads"),
            F.max(F.xxhash64("neighbour")).alias("tiebreak"),
        )
        .join(labels, "node")
        .groupBy("node", "shard")
        .agg(
            F.max(F.when(F.col("leads"), candidate)).alias("best"),
            F.sum(
                F.when(
                    F.col("target") == F.col("shard"), F.col("neighbours")
                ).otherwise(0)
            ).alias("at_home"),
        )
        .select(
            "node",
            "shard",
            "best.target",
            (F.col("best.neighbours") - F.col("at_home")).alias("gain"),
        )
        .filter(F.col("gain") > 0)
    )


def _select_moves_within_quota(
    proposed_moves: DataFrame, quotas: Mapping[ShardPair, int]
) -> DataFrame:
    """Return the ``node`` and ``target`` of moves within each shard pair's quota, highest log2 gain bucket first."""
    quotas_json = json.dumps(
        [
            {"shard": pair[0], "target": pair[1], "quota": quota}
            for pair, quota in quotas.items()
        ]
    )
    parsed_quotas = F.from_json(
        F.lit(quotas_json), "array<struct<shard: int, target: int, quota: bigint>>"
    )
    quotas_df = proposed_moves.sparkSession.range(1, numPartitions=1).select(
        F.inline(parsed_quotas)
    )
    ranked_moves = _with_row_numbers(
        proposed_moves, ["shard", "target"], -F.floor(F.log2("gain"))
    )
    accepted_moves = ranked_moves.join(
        F.broadcast(quotas_df), ["shard", "target"]
    ).filter(F.col("number") < F.col("quota"))
    return accepted_moves.select("node", "target")


def _with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], *order_by: Column
) -> DataFrame:
    """Add a 0-based row ``number`` within each group, ordered by ``order_by`` and then pseudo-randomly by hash."""
    sort_hash = F.xxhash64(*group_cols, "node")
    bucket_bits = (4 * get_shuffle_task_count(df.sparkSession)).bit_length()
    bucket = F.struct(*order_by, F.shiftright(sort_hash, 64 - bucket_bits))
    return with_exclusive_prefix_sums(
        df, group_cols, bucket, [sort_hash, "node"], {"number": F.lit(1)}
    )


def _balanced_shard_sizes(total: int, num_shards: int) -> list[int]:
    return [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]
