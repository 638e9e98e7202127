SELECT DISTINCT user_id, product_id, transaction_id, created_at FROM purchase_summary
