WITH busy_hours AS (
    SELECT DISTINCT date_trunc('hour', timezone('UTC', created_at)) AS hour
    FROM purchase_summary
    WHERE created_at IS NOT NULL
),
outages AS (
    SELECT timezone('UTC', hour + INTERVAL 1 HOUR) AS outage_start, timezone('UTC', next_hour) AS outage_end,
           date_diff('hour', hour, next_hour) - 1 AS empty_hours
    FROM (SELECT hour, lead(hour) OVER (ORDER BY hour) AS next_hour FROM busy_hours)
    WHERE empty_hours > 0
)
SELECT outage_start, outage_end, empty_hours, count(created_at) AS payment_rows, payment_rows = 0 AS upstream_silent
FROM outages LEFT JOIN payment_transaction ON created_at >= outage_start AND created_at < outage_end
GROUP BY outage_start, outage_end, empty_hours
