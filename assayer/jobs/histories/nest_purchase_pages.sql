WITH numbered AS (
    SELECT *, row_number() OVER (
                  PARTITION BY user_id, product_id
                  ORDER BY created_at NULLS FIRST, transaction_id NULLS FIRST, expire_time_after_purchase NULLS FIRST
              ) AS step
    FROM purchase_summary
)
SELECT user_id, product_id, (step - 1) // 1000 + 1 AS page_no,
       list(struct_pack(transaction_id, created_at, expire_time_after_purchase) ORDER BY step) AS purchases
FROM numbered
GROUP BY user_id, product_id, page_no
