WITH RECURSIVE
numbered AS (
    SELECT *, element.created_at
    FROM (
        SELECT history_id AS chain, generate_subscripts(purchases, 1) AS step, unnest(purchases) AS element
        FROM purchase_history
    )
),
-- include: stack_chains.sql
, packed AS (
    SELECT chain AS history_id,
           list(
               CASE WHEN element IS NOT NULL THEN struct_pack(
                   user_id := element.user_id,
                   product := element.product,
                   expire_time_after_purchase := make_timestamptz(expire_ms * 1000),
                   transaction_id := element.transaction_id,
                   created_at := element.created_at
               ) END
               ORDER BY step
           ) AS elements
    FROM stacked
    GROUP BY chain
)
SELECT history_id, coalesce(elements, purchases) AS processed FROM purchase_history LEFT JOIN packed USING (history_id)
