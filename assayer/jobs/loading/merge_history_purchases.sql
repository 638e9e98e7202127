WITH target AS (
    SELECT transaction_id, min(user_id) AS user_id, min(product_id) AS product_id, min(created_at) AS created_at
    FROM purchase_summary
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
),
source AS (
    SELECT element.transaction_id, element.user_id, element.product AS product_id, element.created_at
    FROM (SELECT *, generate_subscripts(purchases, 1) AS place, unnest(purchases) AS element FROM purchase_history)
    WHERE element.transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY element.transaction_id ORDER BY fetched_at DESC, history_id DESC, place DESC
    ) = 1
)
SELECT transaction_id, coalesce(t.user_id, s.user_id) AS user_id, coalesce(t.product_id, s.product_id) AS product_id,
       coalesce(t.created_at, s.created_at) AS created_at,
       CASE WHEN t.transaction_id IS NULL THEN 'inserted'
            WHEN (t.user_id IS NULL AND s.user_id IS NOT NULL)
              OR (t.product_id IS NULL AND s.product_id IS NOT NULL)
              OR (t.created_at IS NULL AND s.created_at IS NOT NULL) THEN 'repaired'
            ELSE 'unchanged' END AS outcome
FROM target t FULL JOIN source s USING (transaction_id)
