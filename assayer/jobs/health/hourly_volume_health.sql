WITH purchases AS (SELECT date_trunc('hour', timezone('UTC', created_at)) AS hour, created_at FROM purchase_summary),
hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM purchases)
SELECT timezone('UTC', hour) AS hour_start, count(created_at) AS row_count, row_count < 1 AS isFailed
FROM hours LEFT JOIN purchases USING (hour)
GROUP BY hour
