WITH placed AS (
    SELECT window_minutes, window_minutes * 60000000 AS length, received_at, epoch_us(created_at) AS created_us,
           created_us - (created_us % length + length) % length AS start_us
    FROM purchase_summary, (VALUES (60::BIGINT), (15)) AS lengths(window_minutes)
    WHERE created_at IS NOT NULL
),
calendar AS (
    SELECT window_minutes, length, unnest(generate_series(min(start_us), max(start_us), length)) AS start_us
    FROM placed
    GROUP BY window_minutes, length
),
-- Rows and deadlines on one time line. A window closes at the earliest arrival at or past its deadline.
closed AS (
    SELECT window_minutes, start_us, min(received_at) OVER (ORDER BY at_us DESC) AS closed_at
    FROM (
        SELECT window_minutes, start_us, start_us + length + 3600000000 AS at_us FROM calendar
        UNION ALL BY NAME
        SELECT created_us AS at_us, received_at FROM placed
    )
    QUALIFY start_us IS NOT NULL AND closed_at IS NOT NULL
),
counted AS (
    SELECT window_minutes, start_us, closed_at, count(*) FILTER (received_at <= closed_at) AS row_count,
           count(*) FILTER (received_at > closed_at) AS late_rows
    FROM closed LEFT JOIN placed USING (window_minutes, start_us)
    GROUP BY ALL
)
SELECT window_minutes, timezone('UTC', make_timestamp(start_us)) AS window_start, closed_at, row_count, late_rows,
       row_count = 0 AS isFailed
FROM counted
QUALIFY max(row_count) OVER (PARTITION BY window_minutes ORDER BY start_us) > 0
