-- A chain this long cannot be walked by recursion in reasonable time. An expiry is the latest of all
-- earlier starts, each followed by one period for every purchase since.
WITH numbered AS (
    SELECT transaction_id, created_at, row_number() OVER (ORDER BY created_at, transaction_id NULLS FIRST) AS step,
           epoch_ms(date_trunc('millisecond', timezone('UTC', created_at))) AS start_ms
    FROM purchase_summary
    WHERE created_at IS NOT NULL
)
SELECT transaction_id, created_at,
       max(start_ms - step * 2592000000) OVER (ORDER BY step) + (step + 1) * 2592000000 AS expire_ms
FROM numbered
UNION ALL
SELECT transaction_id, created_at, NULL FROM purchase_summary WHERE created_at IS NULL
