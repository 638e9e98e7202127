WITH versions AS (
    SELECT transaction_id, created_at, min(load_id) AS load_id
    FROM purchase_summary
    WHERE transaction_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY transaction_id, created_at
)
SELECT *, first_value(created_at) OVER seniority AS original_created_at,
       first_value(load_id) OVER seniority AS original_load_id
FROM versions
WINDOW seniority AS (PARTITION BY transaction_id ORDER BY load_id, created_at)
QUALIFY created_at <> original_created_at
