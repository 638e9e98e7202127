"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so query plans stay small and losing an executor costs at most
one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.functions.predicates import all_not_null
from assayer.operators.ranking import is_first_occurrence
from assayer.plans.joins import salted_join
from assayer.plans.lineage import materialize
from assayer.plans.windows import OrderedGroups, running_max, running_min


def find_nearest_marked_ancestor(
    nodes: DataFrame, node: str, parent: str, marked: str
) -> DataFrame:
    """Return the nearest marked ``ancestor`` and its ``distance`` for each node that is marked or has such an ancestor.

    Nodes must be unique. Uses pointer jumping: each iteration replaces a node's pointer with its target's pointer,
    doubling the distance covered. If an iteration resolves no new nodes, the remaining ones only lead into cycles.
    """
    is_resolved = F.col("settled")
    pointers = nodes.select(
        node,
        F.when(F.col(marked), F.col(node)).otherwise(F.col(parent)).alias("ancestor"),
        (~F.col(marked)).cast("bigint").alias("distance"),
        F.col(marked).alias("settled"),
    )
    previous_resolved_count = 0
    while True:
        pointers = materialize(pointers.dropna(subset="ancestor"))
        total_count, resolved_count = pointers.agg(
            F.count("*"), F.count_if(is_resolved)
        ).first()
        if resolved_count in (total_count, previous_resolved_count):
            return pointers.filter(is_resolved).drop("settled")
        previous_resolved_count = resolved_count
        next_pointers = pointers.select(
            F.col(node).alias("ancestor"), F.struct(*pointers.columns).alias("_next")
        )
        updated_pointers = salted_join(
            pointers.filter(~is_resolved), next_pointers, ["ancestor"]
        ).select(
            node,
            "_next.ancestor",
            (F.col("distance") + F.col("_next.distance")).alias("distance"),
            "_next.settled",
        )
        pointers = pointers.filter(is_resolved).unionByName(updated_pointers)


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, identified by a member node.

    Uses randomized contraction: each node merges into the neighbour with the smallest hash, self-loops are dropped,
    and the next iteration runs on the contracted graph with a new hash. The first iteration uses the smallest node
    ID instead, which resolves the most common topology, a star centred on its smallest node, in one step.
    """
    contractions = []
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b"))
    for iteration in count():
        non_loop_edges = edges.filter(F.col("a") != F.col("b"))
        edges = materialize(
            non_loop_edges.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            break
        candidates = edges.select(
            F.stack(F.lit(4), "a", "a", "a", "b", "b", "a", "b", "b").alias(
                "node", "near"
            )
        )
        representative = (
            F.min_by("near", F.xxhash64(F.lit(iteration), "near"))
            if iteration
            else F.min("near")
        )
        contractions.append(
            candidates.groupBy("node").agg(representative.alias("component"))
        )
        for endpoint in ("a", "b"):
            joined = salted_join(
                edges, contractions[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    while contractions:
        joined = salted_join(
            contractions.pop(),
            labels.toDF("component", "_final"),
            ["component"],
            "left",
        )
        labels = joined.select(
            "node", F.coalesce("_final", "component").alias("component")
        )
    return labels


def find_one_to_one_conflicts(df: DataFrame, key: str, value: str) -> DataFrame:
    """Find violations of a one-to-one relationship, as groups of pairs connected by a shared key or value.

    Returns one row per group, with ``least_key``, ``least_value``, ``key_count``, ``value_count`` and ``pair_count``.
    Each key is linked only to the smallest key with the same value, so a skewed value adds at most one edge per row.
    """
    pairs = materialize(
        OrderedGroups.of(
            df.filter(all_not_null(key, value)).select(key, value), [value], [key]
        )
        .running(_least_key=running_min(key), _previous_key=running_max(key).before())
        .rows.filter(is_first_occurrence(F.col(key), F.col("_previous_key")))
        .drop("_previous_key")
    )
    components = connected_components(pairs, key, "_least_key").withColumnRenamed(
        "node", key
    )
    return (
        pairs.groupBy(key)
        .agg(
            F.min(value).alias("least_value"),
            F.count_if(F.col(key) == F.col("_least_key")).alias("value_count"),
            F.count("*").alias("pair_count"),
        )
        .join(components, key, "left")
        .filter(F.col("component").isNotNull() | (F.col("pair_count") > 1))
        .groupBy(F.coalesce("component", key).alias("_tangle"))
        .agg(
            F.min(key).alias("least_key"),
            F.min("least_value").alias("least_value"),
            F.count("*").alias("key_count"),
            F.sum("value_count").alias("value_count"),
            F.sum("pair_count").alias("pair_count"),
        )
        .drop("_tangle")
    )
