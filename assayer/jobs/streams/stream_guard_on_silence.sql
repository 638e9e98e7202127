WITH clock AS (
    SELECT timezone('UTC', min(beat_at)) AS first, timezone('UTC', max(beat_at)) AS last FROM scheduler_heartbeat
),
runs AS (
    SELECT hour
    FROM (SELECT first, unnest(generate_series(date_trunc('hour', first), last, INTERVAL 1 HOUR)) AS hour FROM clock)
    WHERE hour >= first
),
arrivals AS (
    SELECT date_trunc('hour', timezone('UTC', received_at)) + INTERVAL 1 HOUR AS hour, count(*) AS arrived,
           max(received_at) AS last_received_at
    FROM purchase_summary
    GROUP BY 1
),
counted AS (
    SELECT runs.hour, if(arrivals.hour = runs.hour, arrived, 0) AS row_count, last_received_at,
           count(*) FILTER (arrivals.hour = runs.hour) OVER (ORDER BY runs.hour) AS passes
    FROM runs ASOF LEFT JOIN arrivals ON runs.hour >= arrivals.hour
)
SELECT timezone('UTC', hour) AS checked_at, row_count, row_count = 0 AS isFailed,
       CASE WHEN row_count = 0 THEN 'ERROR: row count must be > 0 but is 0' END AS error_message,
       count(*) FILTER (row_count = 0) OVER (PARTITION BY passes ORDER BY hour) AS silent_runs, last_received_at
FROM counted
