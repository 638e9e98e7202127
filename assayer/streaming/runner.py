"""Run streaming queries whose results do not depend on micro-batch boundaries or restarts.

Streaming state is kept in Spark's state store, under the query's checkpoint. Every write is tagged with its micro-batch
id, so replaying a batch after a restart is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assayer.plans.joins import prune_by_value_ranges
from assayer.plans.lineage import split_by_condition
from assayer.plans.skew import join_null_safe
from assayer.sources.files import scratch_scope
from assayer.sources.results import ResultTable

LOOKUP_PAGE_ROWS = 500


def start_stream(
    stream: DataFrame,
    state_dir: str,
    on_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` for each micro-batch and checkpoints under ``state_dir``.

    The query processes all available data and stops, unless ``every`` sets a trigger interval (such as ``"1 hour"``).
    In a stateful query, ``on_batch`` must fully consume each batch, even on replay, or the state is not committed.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            on_batch(batch, batch_id)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{state_dir}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()


def start_stream_with_aggregate(
    rows: DataFrame,
    aggregate: DataFrame,
    state_dir: str,
    on_batch: Callable[[DataFrame, DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``on_batch`` with each micro-batch's ``rows`` and the groups it updated in a streaming ``aggregate``.

    This avoids a stream-stream join, which would keep every row in state and send all rows of a hot key to one task.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_rows, updated_groups = split_by_condition(batch, F.col("row").isNotNull())
        on_batch(new_rows.select("row.*"), updated_groups.select("group.*"), batch_id)

    row_structs = rows.select(F.struct("*").alias("row"))
    group_structs = aggregate.select(F.struct("*").alias("group"))
    combined = row_structs.unionByName(group_structs, allowMissingColumns=True)
    return start_stream(combined, state_dir, process_batch, "update", every)


def catch_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all available data.

    Waits twice, because the first wait could end on a source poll that started before the latest data arrived.
    """
    for _ in range(2):
        query.processAllAvailable()


def store_batch(table: ResultTable, batch: DataFrame, batch_id: int) -> DataFrame:
    """Append a stateful query's micro-batch and return the stored rows. A replay is consumed but not written again."""
    if table.has_batch(batch_id):
        batch.write.format("noop").mode("append").save()
    return table.append(batch, batch_id).read_batches({batch_id})


def append_unseen(
    table: ResultTable, batch: DataFrame, batch_id: int, rising: str
) -> None:
    """Deduplicate a batch and append the rows that are not already in ``table``.

    ``rising`` names an integer column that generally increases over time, used to sort the rows and prune lookups.
    Rows where it is null are handled separately so that they are written to their own files.
    """
    existing_rows = table.read()
    is_null = F.col(rising).isNull()
    non_null_rows = batch.filter(~is_null).distinct()
    null_rows = batch.filter(is_null).distinct()
    if table.exists():
        non_null_rows = join_null_safe(
            non_null_rows,
            prune_by_value_ranges(existing_rows, batch, rising),
            batch.columns,
            "anti",
        )
        null_rows = join_null_safe(
            null_rows, existing_rows.filter(is_null), batch.columns, "anti"
        )
    table.append(
        non_null_rows.unionByName(null_rows).sortWithinPartitions(rising), batch_id
    )
