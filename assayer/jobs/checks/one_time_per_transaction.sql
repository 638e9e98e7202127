SELECT transaction_id, count(DISTINCT created_at) AS distinct_times, count(*) AS row_count,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM purchase_summary
GROUP BY transaction_id
HAVING distinct_times <> 1
