WITH RECURSIVE
-- include: stack_subscriptions.sql
SELECT user_id, product_id, transaction_id, created_at,
       epoch_ms(date_trunc('millisecond', timezone('UTC', expire_time_after_purchase))) AS stored_ms,
       expire_ms, stored_ms - expire_ms AS difference_ms, difference_ms IS DISTINCT FROM 0 AS isFailed
FROM stacked
WHERE expire_time_after_purchase IS NOT NULL
