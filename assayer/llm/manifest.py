"""Merkle manifest of a dataset: a root hash that commits to every row, plus an inclusion proof for each row.

The sorted leaves are split into partitions that are complete subtrees, and each partition is hashed locally. A
butterfly exchange follows: in round ``r``, partitions whose indexes differ only in digit ``r`` (base ``fanout``)
exchange their current nodes, and each computes the parent hash independently. Every partition therefore builds the
upper part of its proofs bottom-up. No top-down pass is needed, and no shuffle key has more than ``fanout`` rows.

Digests are lowercase hex SHA-256, and each internal node is the digest of its children's concatenated digests.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.functions.names import quoted
from assayer.functions.times import floor_div
from assayer.llm.layout import (
    broadcast_if_small,
    broadcast_or_salted_join,
    prefilter_by_keys,
)
from assayer.plans.joins import repeat_rows
from assayer.plans.lineage import materialize, materialize_in_scope
from assayer.plans.sizing import get_shuffle_task_count

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
LOCAL_LEVELS = 3

# One step per tree level, from leaf to root, holding the left and right sibling digests.
PROOF_SCHEMA = "array<struct<left: array<string>, right: array<string>>>"

_RESULT_COLUMNS = ("leaf", "subroot", "root", "proof")
_DIGEST_PATTERN = r"\A[0-9a-f]{64}\z"


def leaf_digest(fields: Sequence[Column | str] = DOCUMENT_FIELDS) -> Column:
    """Return a row's digest. Each field is cast to string and encoded as ``<byte length>:<value>``, or ``-`` if null."""
    values = (
        (F.col(quoted(field)) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    encoded = (
        F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )
        for value in values
    )
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if the row is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: _parent_digest(
            F.concat(step["left"], F.array(node), step["right"])
        ),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the digest of all siblings in a proof, ordered by level and then from left to right."""
    return _parent_digest(_flatten_siblings(proof))


@dataclass(frozen=True)
class MerkleManifest:
    """A Merkle manifest with one entry per dataset row.

    ``entries`` is a regular DataFrame with the ``key``, ``by``, ``leaf``, ``subroot``, ``root`` and ``proof`` columns.
    It can be written to any storage and later loaded back into a manifest to validate the dataset.
    """

    entries: DataFrame
    key: str = "doc_id"
    fields: Sequence[str] = DOCUMENT_FIELDS
    by: str = "lang"
    fanout: int = FANOUT

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str = "doc_id",
        by: str = "lang",
        fields: Sequence[str] = DOCUMENT_FIELDS,
        keep: Sequence[str] = (),
        fanout: int = FANOUT,
        local_levels: int = LOCAL_LEVELS,
    ) -> Self:
        """Hash every row's ``fields`` in full, build one tree per ``by`` value, and combine the subroots into a root.

        Leaves are sorted by ``key`` and subroots by ``by``, ascending with nulls first. Each group of ``fanout`` nodes
        is hashed into a parent, including a final partial group, until one node remains. A single leaf is its own
        subroot and needs no proof steps to reach it. Ties on ``key`` are broken by leaf digest, and each duplicate row
        gets its own leaf. Empty input produces no entries. Columns in ``keep`` should be small; they are passed
        through unless their name collides with a result column.

        Each partition holds ``fanout ** local_levels`` leaves. Partition size affects performance, never the result.
        """
        if fanout < 2 or local_levels < 1:
            raise ValueError("fanout must be at least 2, and local_levels at least 1")
        leaves = df.select(*_leaf_columns(key, by, leaf_digest(fields), keep))
        return cls(
            _MerkleForestBuilder(fanout, local_levels).entries(leaves),
            key,
            fields,
            by,
            fanout,
        )

    def revised(self, updates: DataFrame, removed: DataFrame | None = None) -> Self:
        """Return the manifest after upserting ``updates`` and deleting the keys in ``removed``.

        An upsert replaces all existing rows with that key. The result equals a full ``build``, but only ``updates`` is
        read and hashed; stored leaves are reused for all other rows. ``updates`` must include the passthrough columns.
        Null is treated as a regular key, and a key present in both inputs is upserted.
        """
        join_key = F.struct("order").alias("key")
        entry_columns = self.entries.columns
        new_leaves = materialize(
            updates.select(
                *_leaf_columns(
                    self.key, self.by, leaf_digest(self.fields), entry_columns
                )
            )
        )
        changed_keys = (
            new_leaves[["order"]]
            if removed is None
            else new_leaves[["order"]].union(removed.select(quoted(self.key)))
        )
        stale_keys = materialize(
            changed_keys.distinct().select(join_key, F.lit(True).alias("is_stale"))
        )
        stored_leaves = self.entries.select(
            *_leaf_columns(self.key, self.by, F.col("leaf"), entry_columns),
            _merkle_path(),
        )
        key_bytes = 48 + F.octet_length(F.col("key").cast("string"))
        flagged = broadcast_or_salted_join(
            stored_leaves.select("*", join_key),
            stale_keys,
            "key",
            "path",
            key_bytes,
            "left",
        )
        unchanged = flagged.filter(F.col("is_stale").isNull()).select(
            *new_leaves.columns
        )
        return replace(
            self,
            entries=_MerkleForestBuilder(self.fanout, LOCAL_LEVELS).entries(
                unchanged.union(new_leaves)
            ),
        )

    def root(self) -> str | None:
        """Return the root digest of the dataset, or None if it is empty."""
        first_row = self.entries.select("root").first()
        return first_row and first_row["root"]

    def verify(self, leaf: Column | str = "leaf") -> DataFrame:
        """Return the entries with ``folded_root``, recomputed from ``leaf`` and the proof, and a ``verified`` flag."""
        recomputed = self.entries.withColumn(
            "folded_root", compute_root_from_proof(leaf)
        )
        return recomputed.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def audit(self, df: DataFrame, root: str) -> DataFrame:
        """Verify any subset of a dataset, such as one shard, against a trusted ``root``. The entries are untrusted.

        Returns the key, ``leaf`` and number of ``copies`` of each distinct row. A row is ``verified`` if its leaf has
        valid proofs on at least as many distinct Merkle paths as it has copies, so extra duplicates fail. Empty input
        produces an empty result.
        """
        # Siblings must be well-formed digests, or a forged proof could pass off a digest quoted in a document as a leaf.
        is_valid_proof = F.forall(
            _flatten_siblings("proof"), lambda sibling: sibling.rlike(_DIGEST_PATTERN)
        ) & (compute_root_from_proof("leaf") == root)
        leaf_counts = df.groupBy(
            F.col(quoted(self.key)).alias("key"), leaf_digest(self.fields).alias("leaf")
        ).count()
        leaf_hash = F.xxhash64("leaf").alias("hash")
        audited_leaves = materialize(leaf_counts.select("*", leaf_hash))
        proofs = prefilter_by_keys(
            self.entries.select("leaf", "proof", leaf_hash), audited_leaves, "hash"
        )
        path_counts = proofs.groupBy("leaf").agg(
            F.count_distinct(F.when(is_valid_proof, _merkle_path())).alias("paths")
        )
        return audited_leaves.join(path_counts, "leaf", "left").select(
            F.col("key").alias(self.key),
            "leaf",
            F.col("count").alias("copies"),
            (F.zeroifnull("paths") >= F.col("count")).alias("verified"),
        )

    def differences(self, df: DataFrame) -> DataFrame:
        """Return the keys whose rows differ from the manifest, with ``change`` set to added, removed or altered.

        A different number of duplicate rows counts as a change.
        """
        key = F.col(quoted(self.key)).alias("key")
        count_delta = F.col("surplus")
        current_leaves = df.select(
            key, leaf_digest(self.fields).alias("leaf"), F.lit(1).alias("surplus")
        )
        change_type = (
            F.when(F.min(count_delta) > 0, "added")
            .when(F.max(count_delta) < 0, "removed")
            .otherwise("altered")
        )
        return (
            current_leaves.union(self.entries.select(key, "leaf", F.lit(-1)))
            .groupBy("key", "leaf")
            .agg(F.sum(count_delta).alias("surplus"))
            .filter(count_delta != 0)
            .groupBy(F.col("key").alias(self.key))
            .agg(change_type.alias("change"))
        )


@dataclass(frozen=True)
class _MerkleForestBuilder:
    """Builds one Merkle tree per ``tree`` value from ``tree``, ``order``, ``leaf`` and passthrough ``row`` columns."""

    fanout: int
    local_levels: int

    def entries(self, leaves: DataFrame) -> DataFrame:
        """Build the trees and a top-level tree over their subroots, and return each row with its full proof."""
        partitions = self.grow(leaves)
        subroots = partitions.filter(F.col("partition") == 0).select(
            F.col("tree").alias("order"),
            F.col("node").alias("leaf"),
            F.col("tree").alias("row"),
        )
        subroot_proofs = self.leaves(self.grow(subroots.withColumn("tree", F.lit(0))))
        subroot_proofs = materialize(
            subroot_proofs.selectExpr("row AS tree", "node AS root", "proof AS to_root")
        )
        with_root = broadcast_or_salted_join(
            partitions,
            subroot_proofs,
            "tree",
            "partition",
            256 + 96 * self.fanout * F.size("to_root"),
        )
        entries = self.leaves(
            with_root.withColumn("upper", F.concat("upper", "to_root")), "root"
        )
        return entries.select(
            "row.*", "leaf", F.col("node").alias("subroot"), "root", "proof"
        )

    def grow(self, leaves: DataFrame) -> DataFrame:
        """Return one row per ``partition`` with its ``rows``, ``levels``, ``upper`` proof and tree root ``node``."""
        spark = leaves.sparkSession
        partitions = materialize_in_scope(
            spark, lambda: self._hash_locally(_with_leaf_positions(leaves))
        )
        upper_proofs = materialize(
            self._exchange(partitions.select("tree", "partition", "partitions", "node"))
        )
        upper_proofs = broadcast_if_small(
            upper_proofs, 256 + 96 * self.fanout * F.size("upper")
        )
        return partitions.drop("node").join(upper_proofs, ["tree", "partition"])

    def leaves(self, partitions: DataFrame, *extra_columns: str) -> DataFrame:
        """Explode partitions into one record per ``row`` with its ``leaf``, ``proof`` and tree root ``node``."""

        def build_entry(row: Column, leaf_index: Column) -> Column:
            def build_step(level: Column, height: Column) -> Column:
                node_index = F.floor(
                    leaf_index
                    / F.lit(
                        [self.fanout**exponent for exponent in range(self.local_levels)]
                    )[height]
                ).cast("int")
                left_count = node_index % self.fanout
                right_count = self.fanout - 1 - left_count
                return _proof_step(
                    F.slice(level, node_index - left_count + 1, left_count),
                    F.slice(level, node_index + 2, right_count),
                )

            lower_proof = F.transform(
                F.slice("levels", 1, F.size("levels") - 1), build_step
            )
            return F.struct(
                row.alias("row"),
                F.col("levels")[0][leaf_index].alias("leaf"),
                lower_proof.alias("lower"),
            )

        exploded = partitions.select(
            "node", "upper", *extra_columns, F.inline(F.transform("rows", build_entry))
        )
        return exploded.select(
            "row",
            "leaf",
            "node",
            *extra_columns,
            F.concat("lower", "upper").alias("proof"),
        )

    def _hash_locally(self, indexed_leaves: DataFrame) -> DataFrame:
        """Collect each partition's leaves and hash them into one ``node``. Small trees stop before ``local_levels``."""
        partition_size = self.fanout**self.local_levels
        tree_size = F.col("size")
        sorted_leaves = F.sort_array(
            F.collect_list(F.struct("position", "leaf", "row"))
        )
        grouped = (
            indexed_leaves.withColumn(
                "partition", floor_div(F.col("position"), partition_size)
            )
            .repartition(
                get_shuffle_task_count(indexed_leaves.sparkSession), "tree", "partition"
            )
            .groupBy("tree", "partition", "size")
            .agg(sorted_leaves.alias("members"))
            .selectExpr(
                "tree",
                "partition",
                "size",
                "members.row AS rows",
                "members.leaf AS level0",
            )
        )
        for height in range(self.local_levels):
            parents = F.when(
                tree_size > self.fanout**height, self._parents(F.col(f"level{height}"))
            )
            grouped = grouped.withColumn(f"level{height + 1}", parents)
        levels = F.array_compact(
            F.array(*(f"level{height}" for height in range(self.local_levels + 1)))
        )
        partition_count = (floor_div(tree_size - 1, partition_size) + 1).alias(
            "partitions"
        )
        hashed = grouped.select(
            "tree", "partition", partition_count, "rows", levels.alias("levels")
        )
        return hashed.withColumn("node", F.element_at("levels", -1)[0])

    def _parents(self, level: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(level), F.lit(self.fanout))
        return F.transform(
            starts, lambda start: _parent_digest(F.slice(level, start, self.fanout))
        )

    def _exchange(self, nodes: DataFrame) -> DataFrame:
        """Run the butterfly exchange, giving each partition its tree's root ``node`` and its ``upper`` proof."""
        partition_id = F.col("partition")
        partition_count = F.col("partitions")
        max_partitions = nodes.agg(F.max(partition_count)).first()[0] or 1
        strides = [
            self.fanout**digit
            for digit in range(max_partitions.bit_length())
            if self.fanout**digit < max_partitions
        ]
        state = self._with_relays(nodes, strides).withColumn(
            "upper", F.array().cast(PROOF_SCHEMA)
        )
        for stride in strides:
            peer_window = Window.partitionBy(
                "tree",
                floor_div(partition_id, stride * self.fanout),
                partition_id % stride,
            )
            indexed_node = F.when(
                F.col("node").isNotNull(), F.struct(partition_id, "node")
            )
            exchanged = state.withColumn(
                "run", F.sort_array(F.collect_list(indexed_node).over(peer_window))
            )
            left = F.filter("run", lambda peer: peer["partition"] < partition_id)[
                "node"
            ]
            right = F.filter("run", lambda peer: peer["partition"] > partition_id)[
                "node"
            ]
            has_parent = (partition_count > stride) & (F.size("run") > 0)
            state = exchanged.select(
                *("tree", "partition", "partitions"),
                F.when(has_parent, _parent_digest(F.col("run.node")))
                .otherwise(F.col("node"))
                .alias("node"),
                F.when(has_parent, F.array_append("upper", _proof_step(left, right)))
                .otherwise(F.col("upper"))
                .alias("upper"),
            )
        return state.filter(partition_id < partition_count).drop("partitions")

    def _with_relays(self, nodes: DataFrame, strides: Sequence[int]) -> DataFrame:
        """Pad each tree's last branch with empty relay partitions so that every real partition has exchange peers.

        There are always fewer relay partitions than real ones.
        """
        if len(strides) < 2:
            return nodes
        partition_count = F.col("partitions")
        max_stride = F.greatest(
            *(F.when(partition_count > stride, stride) for stride in strides)
        )
        padding = nodes.filter(F.col("partition") == 0).select(
            "tree",
            partition_count,
            F.pmod(-partition_count, max_stride).alias("missing"),
        )
        relays = repeat_rows(
            padding.filter(F.col("missing") > 0), "missing", index="partition"
        )
        return nodes.unionByName(
            relays.withColumn("partition", partition_count + F.col("partition")),
            allowMissingColumns=True,
        )


def _leaf_columns(key: str, by: str, leaf: Column, keep: Sequence[str]) -> list[Column]:
    """Return the input columns for ``_MerkleForestBuilder``. ``by`` is wrapped in a struct to make joins null-safe."""
    passthrough_columns = [
        name for name in dict.fromkeys([key, by, *keep]) if name not in _RESULT_COLUMNS
    ]
    return [
        F.struct(F.col(quoted(by)).alias("value")).alias("tree"),
        F.col(quoted(key)).alias("order"),
        leaf.alias("leaf"),
        F.struct(*map(quoted, passthrough_columns)).alias("row"),
    ]


def _with_leaf_positions(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``position`` in its tree and the tree's ``size``. Large trees are sorted across many tasks."""
    spark = leaves.sparkSession

    def sort_leaves() -> DataFrame:
        # Materialize first because range partitioning reads its input twice. The serial ID avoids skew from duplicates.
        with_serial = materialize(
            leaves.withColumn("serial", F.monotonically_increasing_id())
        )
        sort_keys = ("tree", "order", "leaf", "serial")
        partitioned = (
            with_serial.repartitionByRange(get_shuffle_task_count(spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("order")
        )
        return partitioned.withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )

    sorted_leaves = materialize_in_scope(spark, sort_leaves)
    tree_window = Window.partitionBy("tree")
    offset = (
        F.sum("count").over(tree_window.orderBy("range"))
        - F.col("count")
        - F.col("first")
    )
    range_offsets = materialize(
        sorted_leaves.groupBy("tree", "range")
        .agg(F.count("*").alias("count"), F.min("serial").alias("first"))
        .select(
            "tree",
            "range",
            offset.alias("offset"),
            F.sum("count").over(tree_window).alias("size"),
        )
    )
    with_offsets = sorted_leaves.join(
        broadcast_if_small(range_offsets, 128), ["tree", "range"]
    )
    return with_offsets.select(
        "tree",
        "size",
        "leaf",
        "row",
        (F.col("serial") + F.col("offset")).alias("position"),
    )


def _flatten_siblings(proof: Column | str) -> Column:
    return F.flatten(
        F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    )


def _merkle_path() -> Column:
    """Return an entry's index among its siblings at each level. The path is unique even for duplicate rows."""
    return F.transform("proof", lambda step: F.size(step["left"])).alias("path")


def _parent_digest(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def _proof_step(left: Column, right: Column) -> Column:
    return F.struct(left.alias("left"), right.alias("right"))
