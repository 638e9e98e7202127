SELECT transaction_id, created_at,
       rank() OVER (ORDER BY created_at, transaction_id) AS created_at_rank,
       rank() OVER (ORDER BY transaction_id, created_at) AS transaction_id_rank
FROM purchase_summary
WHERE transaction_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY created_at_rank <> transaction_id_rank
