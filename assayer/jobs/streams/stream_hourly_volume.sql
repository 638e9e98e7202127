WITH purchases AS (
    SELECT date_trunc('hour', timezone('UTC', created_at)) AS hour,
           timezone('UTC', received_at) >= hour + INTERVAL 2 HOUR AS late
    FROM purchase_summary
),
hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM purchases)
SELECT timezone('UTC', hour) AS hour_start, count(*) FILTER (NOT late) AS on_time_rows,
       count(*) FILTER (late) AS late_rows, on_time_rows = 0 AS isFailed
FROM hours LEFT JOIN purchases USING (hour)
GROUP BY hour
