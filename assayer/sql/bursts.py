"""Detect charges repeated under different transaction IDs, using a ``register_batch_function`` rule and a SQL query.

A burst ends a fixed duration after its first row, so the start of each burst depends on all previous bursts. This
cannot be expressed with a window function.
"""

from bisect import bisect_left
from datetime import timedelta

import pyarrow as pa

from assayer.functions.times import microseconds
from assayer.sql.table_functions import BatchRule

BURST_FRAGMENTS_SCHEMA = """user_id bigint, product_id bigint, burst_no bigint, first_transaction_id bigint, first_us bigint,
                  last_us bigint, piece_rows bigint, transaction_ids array<bigint>"""

# The rule emits each burst as fragments of at most one batch, which Spark aggregates, so bursts can be of any size.
REPEATED_CHARGES_SQL = """
WITH charges AS (
    SELECT user_id, product_id, transaction_id, unix_micros(created_at) AS created_us
    FROM {payments}
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT user_id, product_id, burst_no, first_transaction_id,
       timestamp_micros(min(first_us)) AS started_at, timestamp_micros(max(last_us)) AS ended_at,
       sum(piece_rows) FILTER (WHERE place = 0) AS row_count, count(DISTINCT transaction_id) AS distinct_ids
FROM burst_pieces(TABLE(charges) PARTITION BY (user_id, product_id) ORDER BY (created_us, transaction_id))
LATERAL VIEW posexplode(transaction_ids) AS place, transaction_id
GROUP BY user_id, product_id, burst_no, first_transaction_id
HAVING distinct_ids > 1
"""


def make_burst_rule(duration: timedelta) -> BatchRule:
    """Build a rule that emits ``BURST_FRAGMENTS_SCHEMA`` rows for every burst with more than one row.

    The first row of a burst is buffered until a second row arrives.
    """
    duration_us = microseconds(duration)
    if duration_us <= 0:
        raise ValueError("length must be positive")

    def process_batch(
        state: tuple | None, charges: pa.RecordBatch
    ) -> tuple[tuple, list[tuple]]:
        ids, times = (
            charges[name].to_numpy().tolist()
            for name in ("transaction_id", "created_us")
        )
        burst_no, first_id, burst_end_us, buffered = state or (0, None, times[0], [])
        fragments, start = [], 0
        while start < len(times):
            if is_new_burst := times[start] >= burst_end_us:
                burst_no = burst_no + 1
                first_id = ids[start]
                burst_end_us = times[start] + duration_us
                buffered = []
            end = bisect_left(times, burst_end_us, start)
            buffered.append(
                (
                    burst_no,
                    first_id,
                    times[start],
                    times[end - 1],
                    end - start,
                    sorted(set(ids[start:end])),
                )
            )
            if not is_new_burst or end - start > 1:
                fragments += buffered
                buffered = []
            start = end
        key = [
            charges[name][0].as_py() for name in ("user_id", "product_id") if fragments
        ]
        return (burst_no, first_id, burst_end_us, buffered), [
            (*key, *fragment) for fragment in fragments
        ]

    return process_batch
