WITH screened AS (
    SELECT *,
           CASE WHEN user_id IS NULL OR product_id IS NULL OR transaction_id IS NULL OR created_at IS NULL
                    THEN 'missing_field'
                WHEN product_id NOT IN (SELECT product_id FROM subscription_products) THEN 'unknown_product'
           END AS defect
    FROM purchase_summary
)
SELECT user_id, product_id, expire_time_after_purchase, transaction_id, created_at, received_at, load_id,
       CASE WHEN defect IS NOT NULL THEN defect
            WHEN row_number() OVER precedence = 1 THEN 'kept'
            WHEN created_at = first_value(created_at) OVER precedence THEN 'duplicate'
            ELSE 'time_conflict' END AS outcome
FROM screened
WINDOW precedence AS (
    PARTITION BY transaction_id, defect
    ORDER BY received_at, load_id, created_at, user_id, product_id, expire_time_after_purchase NULLS FIRST
)
