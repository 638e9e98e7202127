WITH RECURSIVE
-- include: stack_subscriptions.sql
, in_spells AS (
    SELECT *, count(*) FILTER (previous_ms IS NULL OR start_ms > previous_ms)
                  OVER (PARTITION BY chain ORDER BY step) AS spell_no
    FROM stacked
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT user_id, product_id, spell_no, min(created_at) AS started_at, count(*) AS purchase_count,
       max(expire_ms) AS expire_ms, first(start_ms - previous_ms ORDER BY step) AS lapse_ms
FROM in_spells
GROUP BY user_id, product_id, spell_no
