SELECT user_id, product_id AS product, date_trunc('month', timezone('UTC', created_at))::DATE AS month_start,
       count(*) AS purchase_count,
       list(
           struct_pack(transaction_id, created_at, expire_time_after_purchase)
           ORDER BY created_at NULLS FIRST, transaction_id NULLS FIRST, expire_time_after_purchase NULLS FIRST
       ) AS purchases
FROM purchase_summary
GROUP BY user_id, product, month_start
