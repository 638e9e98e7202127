WITH RECURSIVE
-- include: stack_subscriptions.sql
, used AS (SELECT * FROM stacked WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL),
covered AS (
    SELECT user_id, product_id, created_at, expire_ms, last_ms,
           unnest(range(start_ms // 86400000 - 1, least(expire_ms, last_ms) // 86400000 + 1)) * 86400000 AS midnight_ms
    FROM (SELECT *, max(start_ms) OVER () AS last_ms FROM used)
)
SELECT product_id, make_timestamp(midnight_ms * 1000)::DATE AS active_day, count(DISTINCT user_id) AS active_users
FROM covered
WHERE epoch_us(created_at) <= midnight_ms * 1000 AND midnight_ms <= least(expire_ms, last_ms)
GROUP BY product_id, midnight_ms
