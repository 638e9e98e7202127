WITH arrivals AS (
    SELECT date_trunc('hour', timezone('UTC', received_at)) AS hour, count(*) AS arrived
    FROM purchase_summary
    GROUP BY hour
),
runs AS (SELECT unnest(generate_series(min(hour), max(hour) + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour FROM arrivals),
counted AS (
    SELECT hour, sum(coalesce(arrived, 0)) OVER (ORDER BY hour)::BIGINT - coalesce(arrived, 0) AS row_count
    FROM runs LEFT JOIN arrivals USING (hour)
)
SELECT timezone('UTC', hour) AS checked_at, row_count, row_count = 0 AS isFailed,
       CASE WHEN isFailed THEN 'ERROR: row count must be > 0 but is 0' END AS error_message
FROM counted
