"""Near-duplicate detection with bottom-k MinHash sketches, without enumerating all pairs in a cluster.

1. Sketch every text and collapse exact duplicates into one node.
2. Build an inverted index from sketch values to posting lists of nodes. Similar texts share most of their values, so
   they must share one of their rarest. Only those are indexed (prefix filtering), which excludes boilerplate common
   to many unrelated texts.
3. Compare each list's members with its leader. This resolves a cluster of near-duplicates in linear time.
4. Compare all pairs in lists that still span several components, except within the largest component. In hot lists
   with many components, such as pages from one template, an exact count of shared shingles first prunes most pairs.

Comparisons run in tiles of bounded size: pairs are screened on sketches, then verified exactly on the texts.
Step 4 is quadratic only for texts that have almost no unique shingles but still are not near-duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.llm.batches import MEGABYTE, map_texts
from assayer.llm.columns import text_digest, with_struct_fields
from assayer.llm.layout import sparse_join
from assayer.llm.sketches import (
    EDGE_SCHEMA,
    SCREENED_SCHEMA,
    SKETCH_SCHEMA,
    BottomKMinHash,
)
from assayer.operators.graphs import connected_components
from assayer.plans.joins import salted_join
from assayer.plans.lineage import materialize, materialize_in_scope
from assayer.plans.sizing import get_shuffle_task_count

# Approximate number of documents per tile side; fewer if they have more than _TYPICAL_SHINGLE_COUNT shingles.
DOCUMENTS_PER_TILE = 1024
_TYPICAL_SHINGLE_COUNT = 1024
# An extra leader tile costs only one more copy of the leader, so these tiles can be small enough to balance task load.
_LEADER_TILES_PER_SIDE = 16
# Below this many components, comparing a list's members directly is cheaper than counting their shared shingles.
_HOT_LIST_MIN_COMPONENTS = 32


@dataclass(frozen=True)
class NearDuplicates:
    """Clusters of near-duplicates among documents with ``doc_id`` and ``text`` columns.

    Texts are split on ASCII whitespace, and A-Z are lowercased. A text shorter than the shingle size forms a single
    shingle. A null or blank text has no shingles and never matches, even against an identical text. Long texts are not
    truncated. Other columns are ignored regardless of their names, and empty input produces an empty result.
    """

    docs: DataFrame
    _rows: DataFrame
    _grouped_texts: DataFrame

    @classmethod
    def find(
        cls,
        docs: DataFrame,
        method: BottomKMinHash = BottomKMinHash(),
        tile_documents: int = DOCUMENTS_PER_TILE,
    ) -> Self:
        """Cluster similar texts transitively. ``tile_documents`` bounds task memory and never affects the result."""
        keyed = docs.select("doc_id", "text", text_digest().alias("digest"), _row_key())
        sketched = with_struct_fields(
            keyed, map_texts(partial(map, method.sketch), SKETCH_SCHEMA, 4 * MEGABYTE)
        )
        rows = materialize(
            sketched.drop("text").withColumn("node", F.monotonically_increasing_id())
        )
        clusters = materialize_in_scope(
            docs.sparkSession,
            partial(_cluster_texts, docs, rows, method, tile_documents),
        )
        return cls(docs, rows, clusters)

    def assignments(self) -> DataFrame:
        """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

        ``component_id`` is the minimum ID in the cluster, and is null only if the cluster has no non-null ID. ``kept``
        is true when the two IDs are equal, so it is true for every duplicate of a kept row.
        """
        clusters = self._grouped_texts.select("digest", "component_id")
        rows = _join_by_digest(
            self._rows.select("doc_id", "digest", "n_shingles"), clusters, "left"
        )
        component_id = F.coalesce("component_id", "doc_id")
        is_canonical = component_id.eqNullSafe(F.col("doc_id"))
        return rows.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            is_canonical.alias("kept"),
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated documents with all columns: exactly one row per cluster, with the minimum ID."""
        keyed = self.docs.select(
            F.struct("*").alias("row"), text_digest().alias("digest")
        )
        is_canonical = F.col("wins").isNull() | (
            F.col("wins") & F.col("row.doc_id").eqNullSafe(F.col("component_id"))
        )
        canonical_rows = _join_by_digest(keyed, self._grouped_texts, "left").filter(
            is_canonical
        )
        # Rows with identical ID and text all pass that filter, so shuffle only those rows to deduplicate them.
        row_counts = (
            self._rows.filter(F.col("n_shingles") > 0)
            .groupBy("digest", "doc_id")
            .count()
        )
        duplicate_digests = materialize(
            row_counts.filter(F.col("count") > 1).select("digest").distinct()
        )
        if not duplicate_digests.isEmpty():
            deduplicated = _join_by_digest(
                canonical_rows, duplicate_digests, "semi"
            ).dropDuplicates(["digest"])
            canonical_rows = _join_by_digest(
                canonical_rows, duplicate_digests, "anti"
            ).unionByName(deduplicated)
        return canonical_rows.select("row.*")


def _cluster_texts(
    docs: DataFrame, rows: DataFrame, method: BottomKMinHash, tile_documents: int
) -> DataFrame:
    """Cluster the sketched ``rows`` using the steps in the module docstring."""
    texts = materialize(
        rows.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
    )
    duplicate_texts = texts.filter(F.col("copies") > 1).select(
        "digest", F.col("node").alias("first_node")
    )
    is_first = F.coalesce("first_node", "node") == F.col("node")
    candidates = _find_candidates(
        docs,
        _join_by_digest(rows, duplicate_texts, "left")
        .filter(is_first)
        .drop("first_node"),
    )

    find_edges = partial(_verify_candidate_pairs, method, candidates)
    followers = materialize(_build_followers(candidates, tile_documents))
    components = materialize(
        connected_components(find_edges(_build_leader_tiles(followers)), "a", "b")
    )
    members = _prune_hot_lists(
        method, candidates, _with_components(followers, components)
    )
    merged = connected_components(find_edges(_remaining_tiles(members)), "a", "b")
    return _with_canonical_flags(texts, _relabel_components(components, merged))


def _row_key() -> Column:
    """Return a join key for looking up a row. Unlike the digest, it is not shared by all rows with the same text."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def _join_by_digest(rows: DataFrame, texts: DataFrame, how: str) -> DataFrame:
    """Join on digest, broadcasting the narrow ``texts`` table if its measured size fits.

    Otherwise, salt the join to handle skew from heavily duplicated texts.
    """
    return sparse_join(rows, texts, "digest", 72, how, salted_join)


def _find_candidates(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return the nodes that share enough sketch values to match, with their text and their posting ``lists``.

    Prefix filtering drops a node's ``required - 1`` most frequent shared values, which are too few to match alone.
    """
    postings = sketches.select("node", "required", F.explode("sketch").alias("value"))
    list_lengths = (
        postings.groupBy("value")
        .agg(F.count("*").alias("length"))
        .filter(F.col("length") > 1)
    )
    prefixes = materialize(
        salted_join(postings, list_lengths, ["value"])
        .groupBy("node", "required")
        .agg(F.collect_list(F.struct("length", "value")).alias("shared"))
        .filter(F.size("shared") >= F.col("required"))
        .select(
            "node",
            F.slice(
                F.sort_array("shared"), 1, F.size("shared") - F.col("required") + 1
            ).alias("lists"),
        )
    )
    candidate_sketches = _semi_join(sketches, prefixes, "node")
    texts = _semi_join(
        docs.select(_row_key(), "text"), candidate_sketches, "row_key"
    ).select(text_digest().alias("digest"), "text")
    return materialize(
        candidate_sketches.join(prefixes, "node").join(
            texts.dropDuplicates(["digest"]), "digest"
        )
    )


def _semi_join(large_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    return sparse_join(large_df, keys_df.select(key), key, 16, "semi")


def _build_followers(suspects: DataFrame, tile_documents: int) -> DataFrame:
    """Return one row per posting list and member, excluding the list's ``leader`` (the member in the most lists).

    ``weight`` is the fraction of a tile side the member fills, and ``position`` is the list's index in its ``lists``.
    """
    weight = (
        F.greatest(F.col("n_shingles") / _TYPICAL_SHINGLE_COUNT, F.lit(1))
        / tile_documents
    )
    members = suspects.select(
        "node",
        weight.alias("weight"),
        F.size("lists").alias("n_lists"),
        F.posexplode("lists").alias("position", "list"),
    ).select("node", "weight", "n_lists", "position", "list.*")
    leaders = members.groupBy("value").agg(
        F.max_by("node", F.struct("n_lists", -F.col("node"))).alias("leader")
    )
    return salted_join(members, leaders, ["value"]).filter(
        F.col("node") != F.col("leader")
    )


def _build_leader_tiles(followers: DataFrame) -> DataFrame:
    """Build tiles that each compare one leader with a block of its followers from any posting list."""
    distinct_pairs = materialize(
        followers.select("leader", "node", "weight").distinct()
    )
    block_counts = distinct_pairs.groupBy("leader").agg(
        F.ceil(F.sum("weight") * _LEADER_TILES_PER_SIDE).alias("blocks")
    )
    pairs = salted_join(distinct_pairs, block_counts, ["leader"])
    tile_id = F.xxhash64("leader", F.pmod(F.xxhash64("node"), "blocks")).alias("tile")
    sides = F.stack(F.lit(2), "leader", F.lit(True), "node", F.lit(False)).alias(
        "node", "probes"
    )
    default_columns = {
        "component": F.col("node"),
        "mirrored": F.lit(False),
        "position": F.lit(0),
    }
    return pairs.select(tile_id, sides).distinct().withColumns(default_columns)


def _with_components(followers: DataFrame, components: DataFrame) -> DataFrame:
    return materialize(
        followers.join(components, "node", "left").select(
            "length",
            "value",
            "node",
            "weight",
            "position",
            F.coalesce("component", "node").alias("component"),
        )
    )


def _prune_hot_lists(
    method: BottomKMinHash, suspects: DataFrame, members: DataFrame
) -> DataFrame:
    """Drop members that cannot match within their list, and flag those that can be the ``smaller`` text of a match.

    Two texts from different components of a hot list can share only shingles that occur in several hot-list
    components. At a similarity of 3/4, these must make up 3/4 of each text and 6/7 of the smaller one. The bound is
    exact.
    """
    long_list_members = members.filter(F.col("length") > _HOT_LIST_MIN_COMPONENTS)
    component_counts = long_list_members.groupBy("value").agg(
        F.count_distinct("component").alias("components")
    )
    hot_lists = materialize(
        component_counts.filter(F.col("components") >= _HOT_LIST_MIN_COMPONENTS).select(
            "value"
        )
    )
    if hot_lists.isEmpty():
        return members.withColumn("smaller", F.lit(True))
    hot_members = materialize(salted_join(members, hot_lists, ["value"], "semi"))
    texts = hot_members.select("node", "component").distinct().join(suspects, "node")
    hashes = map_texts(
        partial(map, method.shingle_hashes), "array<bigint>", 4 * MEGABYTE
    )
    shingles = materialize(
        texts.select("component", F.explode(hashes).alias("shingle")).distinct()
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("component").alias("component"), F.count("*").alias("owners")
    )
    unshared = shingle_counts.filter(F.col("owners") == 1).select(
        "component", F.lit(-1).alias("shared")
    )
    by_component = unshared.union(shingles.select("component", F.lit(1))).groupBy(
        "component"
    )
    n_shared = F.col("shared")
    n_shingles = F.col("n_shingles")
    eligible_nodes = materialize(
        salted_join(
            texts.drop("text"),
            by_component.agg(F.sum(n_shared).alias("shared")),
            ["component"],
        )
        .filter(100 * n_shared >= method.percent * n_shingles)
        .select(
            "node",
            (
                (100 + method.percent) * n_shared >= 2 * method.percent * n_shingles
            ).alias("smaller"),
        )
    )
    other_members = salted_join(members, hot_lists, ["value"], "anti").withColumn(
        "smaller", F.lit(True)
    )
    return materialize(
        other_members.unionByName(hot_members.join(eligible_nodes, "node"))
    )


def _remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare a subset of each list's followers (the probe side) with all of its followers.

    Any new edge has an endpoint outside the list's largest component and an endpoint flagged ``smaller``. Whichever of
    those two sets has less total weight becomes the probe side.
    """
    component_stats = members.groupBy("length", "value", "component").agg(
        F.sum("weight").alias("weight"),
        F.sum(F.col("weight") * F.col("smaller").cast("int")).alias("smaller_weight"),
        F.bit_xor(F.xxhash64("node")).alias("roster"),
    )
    outside_weight = F.sum("weight") - F.max("weight")
    smaller_weight = F.sum("smaller_weight")
    tiling_plan = F.struct(
        "length", "value", "largest", "smaller_probe", "probe_blocks", "target_blocks"
    )
    unresolved_lists = materialize(
        component_stats.groupBy("length", "value")
        .agg(
            F.count("*").alias("components"),
            F.bit_xor("roster").alias("roster"),
            F.max_by("component", F.struct("weight", "component")).alias("largest"),
            (smaller_weight < outside_weight).alias("smaller_probe"),
            F.ceil(F.least(outside_weight, smaller_weight)).alias("probe_blocks"),
            F.ceil(F.sum("weight")).alias("target_blocks"),
        )
        .filter((F.col("components") > 1) & (F.col("probe_blocks") > 0))
        # Deduplicate lists with identical members: only the first has pairs that no earlier list covers.
        .groupBy("roster", "largest")
        .agg(F.min(tiling_plan).alias("first"))
        .select("first.*")
        .drop("length")
    )
    is_probe = F.when(F.col("smaller_probe"), F.col("smaller")).otherwise(
        F.col("component") != F.col("largest")
    )
    unresolved_members = salted_join(members, unresolved_lists, ["value"]).withColumn(
        "mirrored", is_probe
    )

    def build_side(probes: bool) -> DataFrame:
        this_side, other_side = ("probe", "target") if probes else ("target", "probe")
        return (
            (unresolved_members.filter("mirrored") if probes else unresolved_members)
            .withColumn(this_side, F.pmod(F.xxhash64("node"), f"{this_side}_blocks"))
            .withColumn(
                other_side,
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)),
            )
            .withColumns(
                {
                    "tile": F.xxhash64("value", "probe", "target"),
                    "probes": F.lit(probes),
                }
            )
            .select("tile", "node", "probes", "component", "mirrored", "position")
        )

    return build_side(probes=True).union(build_side(probes=False))


def _verify_candidate_pairs(
    method: BottomKMinHash, suspects: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Return the verified edges between components. A text is sent only to tiles where its sketch passed screening."""
    sketched = tiles.join(suspects, "node").select(
        *(
            "tile",
            "node",
            "probes",
            "component",
            "mirrored",
            "n_shingles",
            "sketch",
            "required",
        ),
        F.slice("lists.value", 1, F.col("position")).alias("earlier"),
    )
    screened = _apply_per_tile(sketched, method.screen, SCREENED_SCHEMA)
    return _apply_per_tile(
        screened.join(suspects.select("node", "text"), "node"),
        method.verify,
        EDGE_SCHEMA,
    )


def _apply_per_tile(
    rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each tile. Tiles are small but compute-heavy, so AQE must not coalesce partitions by size."""
    tiles = rows.repartition(get_shuffle_task_count(rows.sparkSession), "tile").groupBy(
        "tile"
    )
    return tiles.applyInArrow(lambda tile: func(tile), schema)


def _relabel_components(components: DataFrame, merged: DataFrame) -> DataFrame:
    """Return each node's final ``component`` after applying the ``merged`` labels to components and singleton nodes."""
    joined = salted_join(
        components, merged.toDF("component", "final"), ["component"], "left"
    )
    relabelled = joined.select(
        "node", F.coalesce("final", "component").alias("component")
    )
    return relabelled.union(merged.join(components, "node", "anti"))


def _with_canonical_flags(texts: DataFrame, components: DataFrame) -> DataFrame:
    """Return each text in a multi-row cluster with the cluster's minimum ID and whether it is canonical (``wins``)."""
    clustered = texts.join(components, "node", "left").filter(
        F.col("component").isNotNull() | (F.col("copies") > 1)
    )
    clustered = materialize(
        clustered.select(
            "digest", "first_id", F.coalesce("component", "node").alias("component")
        )
    )
    sort_key = F.struct(F.isnull("first_id"), "first_id", "digest")
    canonical_texts = clustered.groupBy("component").agg(
        F.min(sort_key).alias("winner")
    )
    return salted_join(clustered, canonical_texts, ["component"]).selectExpr(
        "digest", "winner.first_id AS component_id", "winner.digest = digest AS wins"
    )
