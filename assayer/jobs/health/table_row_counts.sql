SELECT 'purchase_summary' AS table_name, count(*) AS row_count, count(*) = 0 AS isFailed FROM purchase_summary
UNION ALL
SELECT 'payment_transaction', count(*), count(*) = 0 FROM payment_transaction
