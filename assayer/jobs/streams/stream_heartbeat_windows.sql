WITH placed AS (
    SELECT is_row, received_at, epoch_us(created_at) AS at_us, at_us - epoch_us(received_at) > 300000000 AS is_ahead,
           at_us - (at_us % 3600000000 + 3600000000) % 3600000000 AS start_us
    FROM (
        SELECT true AS is_row, created_at, received_at FROM purchase_summary
        UNION ALL
        SELECT false, beat_at, beat_at FROM scheduler_heartbeat
    )
    WHERE created_at IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(start_us), max(start_us), 3600000000)) AS start_us FROM placed
),
-- Rows, beats and deadlines on one time line. An hour closes at the earliest arrival at or past its deadline.
closed AS (
    SELECT start_us, min(received_at) OVER (ORDER BY at_us DESC) AS closed_at
    FROM (
        SELECT start_us, start_us + 7200000000 AS at_us FROM calendar
        UNION ALL BY NAME
        SELECT at_us, received_at FROM placed WHERE NOT is_ahead
    )
    QUALIFY start_us IS NOT NULL AND closed_at IS NOT NULL
),
counted AS (
    SELECT start_us, closed_at, count(*) FILTER (is_row AND in_time) AS row_count,
           count(*) FILTER (is_row AND NOT in_time) AS late_rows, bool_or(in_time) AS is_watched
    FROM (SELECT *, received_at <= closed_at AND NOT is_ahead AS in_time FROM closed LEFT JOIN placed USING (start_us))
    GROUP BY ALL
)
SELECT timezone('UTC', make_timestamp(start_us)) AS window_start, closed_at, row_count, late_rows,
       row_count = 0 AS isFailed
FROM counted
QUALIFY bool_or(is_watched) OVER (ORDER BY start_us)
