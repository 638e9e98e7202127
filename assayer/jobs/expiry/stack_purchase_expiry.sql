WITH RECURSIVE
-- include: stack_subscriptions.sql
SELECT user_id, product_id, transaction_id, created_at, expire_ms,
       CASE WHEN expire_ms < epoch_ms(TIMESTAMP '10000-01-01') THEN make_timestamptz(expire_ms * 1000) END
           AS expire_time_after_purchase
FROM stacked
