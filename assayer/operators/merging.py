"""Merge new or recovered purchases into a stored table with one row per transaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.predicates import all_not_null, any_of
from assayer.operators.nesting import unnest_rows
from assayer.operators.stacking import ResumedStacking, stack_expiry
from assayer.plans.joins import (
    fits_broadcast,
    prune_by_value_ranges,
    broadcast_or_salted_join,
)
from assayer.plans.lineage import materialize
from assayer.sources.files import scratch_scope
from assayer.sources.results import ResultTable
from assayer.sources.schemas import PURCHASE_COLUMNS, PURCHASE_ORDER, SUBSCRIPTION_KEY

STACKED_PURCHASES_SCHEMA = """transaction_id bigint, user_id bigint, product_id bigint, created_at timestamp,
                       load_id bigint, expire_ms bigint, received_at timestamp"""

_TRANSACTION_KEY = ("transaction_id",)
# The row that sorts last by these columns is the current version of a transaction.
_VERSION_ORDER = ("load_id", "received_at", "created_at", "user_id", "product_id")
_LOAD_FINGERPRINTS_SCHEMA = "load_id bigint, row_count bigint, content decimal(38, 0)"
_REPAIRABLE_COLUMNS = ("user_id", "product_id", "created_at")


def merge_new_loads(
    purchases: DataFrame, table: ResultTable, max_batches: int = 3
) -> None:
    """Merge new or changed loads in ``load_id`` order, using at most ``max_batches`` batches.

    A checkpoint table under the path of ``table`` stores the row count and an order-independent hash of each merged
    load. This picks up out-of-order loads, late rows added to an old load, and interrupted batches.
    """
    checkpoint = ResultTable(
        table.spark, f"{table.path}/_merged_loads", _LOAD_FINGERPRINTS_SCHEMA
    )
    content_hash = _exact_sum(F.xxhash64("transaction_id", *_VERSION_ORDER))
    fingerprints = purchases.groupBy("load_id").agg(
        F.count("*").alias("row_count"), content_hash.alias("content")
    )
    with scratch_scope(table.spark):
        is_first_run = not checkpoint.exists()
        pending = materialize(
            fingerprints if is_first_run else fingerprints.subtract(checkpoint.read())
        )
        min_load_id, max_load_id = pending.agg(
            F.min("load_id"), F.max("load_id")
        ).first()
        if min_load_id is None:
            return
        step = (max_load_id - min_load_id) // max_batches + 1
        for start in range(min_load_id, max_load_id + 1, step):
            in_range = F.col("load_id").between(
                start, min(start + step - 1, max_load_id)
            )
            loads, batch = pending.filter(in_range), purchases.filter(in_range)
            if loads.isEmpty():
                continue
            with scratch_scope(table.spark):
                merge_batch(
                    (
                        batch
                        if is_first_run
                        else broadcast_or_salted_join(batch, loads, ["load_id"], "semi")
                    ),
                    table,
                )
            checkpoint.upsert(loads, ["load_id"])


def _exact_sum(value: Column) -> Column:
    """Sum 64-bit integers in three parts to avoid overflow. This is much faster than adding a decimal per row."""
    base = 1 << 22
    parts = (
        F.shiftright(value, 44),
        F.shiftright(value, 22).bitwiseAND(base - 1),
        value.bitwiseAND(base - 1),
    )
    high, middle, low = (F.sum(part).cast("decimal(38, 0)") for part in parts)
    return (high * base + middle) * base + low


def merge_batch(
    batch: DataFrame, table: ResultTable, batch_id: int | None = None
) -> None:
    """Upsert a batch by transaction and recompute the affected subscription chains in a single commit.

    The merge is idempotent: only rows whose values change are upserted.
    """
    incoming = batch.filter(all_not_null(*PURCHASE_COLUMNS))
    latest_versions = incoming.groupBy("transaction_id").agg(
        F.max(F.struct(*_VERSION_ORDER)).alias("new")
    )
    if not table.exists():
        current = latest_versions.select("transaction_id", "new.*")
        table.upsert(
            stack_expiry(materialize(current), SUBSCRIPTION_KEY, PURCHASE_ORDER),
            _TRANSACTION_KEY,
            batch_id,
        )
        return

    stored = table.read()
    pruned = prune_by_value_ranges(stored, incoming, "transaction_id")
    joined = latest_versions.join(
        pruned.select("transaction_id", F.struct(*_VERSION_ORDER).alias("old")),
        "transaction_id",
        "left",
    )
    changes = materialize(
        joined.filter(F.col("old").isNull() | (F.col("new") > F.col("old")))
    )
    new_versions = changes.select("transaction_id", "new.*")
    superseded = changes.filter(F.col("old").isNotNull()).select(
        "transaction_id", "old.*"
    )

    tails = _read_affected_chain_tails(stored, new_versions, superseded).unionByName(
        new_versions, allowMissingColumns=True
    )
    restacked = stack_expiry(
        tails,
        SUBSCRIPTION_KEY,
        PURCHASE_ORDER,
        rule=ResumedStacking(paid_until="_paid_until"),
    )
    updates = materialize(
        restacked.filter(~F.col("expire_ms").eqNullSafe(F.col("_stored_expiry")))
    )
    # Pass only the keys of stored rows being replaced, to keep the many new keys out of the join with the full table.
    replaced_keys = (
        updates.filter("_stays")
        .select(*_TRANSACTION_KEY)
        .union(superseded.select(*_TRANSACTION_KEY))
    )
    table.upsert(
        updates.drop("_stays", "_stored_expiry", "_paid_until"),
        _TRANSACTION_KEY,
        batch_id,
        keys=replaced_keys,
    )


def _read_affected_chain_tails(
    stored: DataFrame, new_versions: DataFrame, superseded: DataFrame
) -> DataFrame:
    """Return the stored rows of each affected chain from its earliest change onward, plus a summary of earlier rows.

    The summary is one row with a null timestamp. A changed transaction affects both its old and its new chain. Every
    batch affects the hottest chain, so the summary avoids sorting that chain's full history each time.
    """
    affected = (
        new_versions.unionByName(superseded)
        .groupBy(*SUBSCRIPTION_KEY)
        .agg(F.min("created_at").alias("_since"))
    )
    if fits_broadcast(2 * new_versions.count()):
        return materialize(
            _collapse_unchanged_prefix(
                stored.join(F.broadcast(affected), list(SUBSCRIPTION_KEY)), superseded
            )
        )

    # An append-only chain needs only its last expiry, which avoids shuffling all of its stored rows.
    chain_ends = stored.groupBy(*SUBSCRIPTION_KEY).agg(
        F.max("created_at").alias("_end"), F.max("expire_ms").alias("_paid_until")
    )
    recompute_from = F.when(F.col("_since") <= F.col("_end"), F.col("_since")).alias(
        "_since"
    )
    existing = materialize(
        affected.join(chain_ends, list(SUBSCRIPTION_KEY)).select(
            *SUBSCRIPTION_KEY, recompute_from, "_paid_until"
        )
    )
    to_recompute = broadcast_or_salted_join(
        stored, existing.dropna(subset="_since").drop("_paid_until"), SUBSCRIPTION_KEY
    )
    append_only = existing.filter(F.col("_since").isNull()).drop("_since")
    return materialize(
        _collapse_unchanged_prefix(to_recompute, superseded)
    ).unionByName(append_only, allowMissingColumns=True)


def _collapse_unchanged_prefix(chains: DataFrame, superseded: DataFrame) -> DataFrame:
    """Aggregate each chain's rows before ``_since`` into one row with a null timestamp, and drop ``superseded`` rows."""
    in_tail = F.col("created_at") >= F.col("_since")
    is_summary = F.col("created_at").isNull()
    tail_columns = (
        F.when(in_tail, F.col(name)).alias(name)
        for name in superseded.columns
        if name not in SUBSCRIPTION_KEY
    )
    return (
        chains.select(
            *SUBSCRIPTION_KEY, *tail_columns, "expire_ms", F.lit(True).alias("_stays")
        )
        .unionByName(
            superseded.withColumn("_stays", F.lit(False)), allowMissingColumns=True
        )
        .groupBy(*superseded.columns)
        .agg(
            F.max("expire_ms").alias("expire_ms"), F.bool_and("_stays").alias("_stays")
        )
        .filter("_stays")
        .select(
            *superseded.columns,
            "_stays",
            F.when(is_summary, F.col("expire_ms")).alias("_paid_until"),
            F.when(~is_summary, F.col("expire_ms")).alias("_stored_expiry"),
        )
    )


def deduplicate_transactions(purchases: DataFrame) -> DataFrame:
    """Return one row per transaction, taking the minimum non-null user, product and timestamp independently."""
    with_id = purchases.filter(F.col("transaction_id").isNotNull())
    return with_id.groupBy("transaction_id").agg(
        *(F.min(name).alias(name) for name in _REPAIRABLE_COLUMNS)
    )


def get_latest_history_purchases(histories: DataFrame) -> DataFrame:
    """Return the store's latest record of each transaction, by fetch time, then history ID, then array position."""
    version = F.struct("fetched_at", "history_id", "element_no", *_REPAIRABLE_COLUMNS)
    return (
        unnest_rows(histories, "purchases")
        .withColumnRenamed("product", "product_id")
        .filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max(version).alias("_latest"))
        .select("transaction_id", *(f"_latest.{name}" for name in _REPAIRABLE_COLUMNS))
    )


def backfill_from_source(source: DataFrame, table: ResultTable) -> None:
    """Insert missing transactions and fill null fields from ``source``, without overwriting non-null values.

    ``source`` must have one row per transaction. ``outcome`` records whether each changed row was inserted or repaired.
    """
    fields = [name for name in source.columns if name not in _TRANSACTION_KEY]
    stored = F.col("_stored")
    has_fillable_null = any_of(
        *(stored[name].isNull() & F.col(name).isNotNull() for name in fields)
    )
    target = table.read().select(*_TRANSACTION_KEY, F.struct(*fields).alias("_stored"))
    changes = (
        source.join(target, "transaction_id", "left")
        .filter(stored.isNull() | has_fillable_null)
        .select(
            *_TRANSACTION_KEY,
            *(F.coalesce(stored[name], name).alias(name) for name in fields),
            F.when(stored.isNull(), "inserted").otherwise("repaired").alias("outcome"),
        )
    )
    table.upsert(changes, _TRANSACTION_KEY)
