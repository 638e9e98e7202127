WITH copies(table_name, test_id, n) AS (
    SELECT 'purchase_summary', 'id', count(*) FROM purchase_summary GROUP BY transaction_id
    UNION ALL
    SELECT 'purchase_summary', 'purchase', count(*) FROM purchase_summary
    GROUP BY user_id, product_id, transaction_id, created_at
    UNION ALL
    SELECT 'purchase_summary', 'row', count(*) FROM purchase_summary whole_row GROUP BY whole_row
    UNION ALL
    SELECT 'payment_transaction', 'id', count(*) FROM payment_transaction GROUP BY transaction_id
    UNION ALL
    SELECT 'payment_transaction', 'purchase', count(*) FROM payment_transaction
    GROUP BY user_id, product_id, transaction_id, created_at
    UNION ALL
    SELECT 'payment_transaction', 'row', count(*) FROM payment_transaction whole_row GROUP BY whole_row
    UNION ALL
    -- A harmless single row per verdict, so that an empty table still gets its three.
    SELECT name, unnest(['id', 'purchase', 'row']), 1
    FROM (VALUES ('purchase_summary'), ('payment_transaction')) t(name)
)
SELECT table_name, test_id, max(n) > 1 AS isFailed, count(*) FILTER (n > 1) AS violations,
       sum(n - 1)::BIGINT AS surplus_rows
FROM copies
GROUP BY table_name, test_id
