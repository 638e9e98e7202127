-- The violations of both dataset tests in both production tables, as tested.
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY table_name ORDER BY created_at NULLS FIRST, transaction_id NULLS FIRST) AS by_time,
           rank() OVER (PARTITION BY table_name ORDER BY transaction_id NULLS FIRST, created_at NULLS FIRST) AS by_id
    FROM (
        SELECT 'purchase_summary' AS table_name, transaction_id, created_at FROM purchase_summary
        UNION ALL
        SELECT 'payment_transaction', transaction_id, created_at FROM payment_transaction
    )
),
counted AS (
    SELECT table_name,
           abs(count(DISTINCT transaction_id) - count(DISTINCT created_at)) AS gap,
           count(*) FILTER (by_time <> by_id) AS misplaced
    FROM (VALUES ('purchase_summary'), ('payment_transaction')) names(table_name) LEFT JOIN ranked USING (table_name)
    GROUP BY table_name
),
tested(table_name, test_id, violations) AS (
    SELECT table_name, 'For every (transaction_id) there is one and only one (created_at): ', gap FROM counted
    UNION ALL
    SELECT table_name, 'Transaction_ids are consecutive: ', misplaced FROM counted
)
