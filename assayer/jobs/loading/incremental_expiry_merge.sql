WITH RECURSIVE
current_rows AS (
    SELECT * FROM purchase_summary
    WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY load_id DESC, received_at DESC, created_at DESC, user_id DESC, product_id DESC
    ) = 1
),
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY user_id, product_id) AS chain,
           row_number() OVER (PARTITION BY user_id, product_id ORDER BY created_at, transaction_id) AS step
    FROM current_rows
),
-- include: stack_chains.sql
SELECT transaction_id, user_id, product_id, created_at, load_id, expire_ms FROM stacked
