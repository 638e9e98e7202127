WITH RECURSIVE
pairs AS MATERIALIZED (
    SELECT DISTINCT transaction_id, created_at FROM purchase_summary
    WHERE transaction_id IS NOT NULL AND created_at IS NOT NULL
),
links AS MATERIALIZED (
    SELECT DISTINCT a.transaction_id AS here, b.transaction_id AS there FROM pairs a JOIN pairs b USING (created_at)
),
reached(origin, transaction_id) AS (
    SELECT min(here), min(here) FROM links GROUP BY there
    UNION
    SELECT origin, there FROM reached JOIN links ON here = transaction_id
),
grouped AS (SELECT transaction_id, min(origin) AS group_id FROM reached GROUP BY transaction_id)
SELECT group_id, min(created_at) AS first_created_at, count(DISTINCT transaction_id) AS id_count,
       count(DISTINCT created_at) AS time_count, count(*) AS pair_count, id_count = time_count AS counts_balance
FROM pairs JOIN grouped USING (transaction_id)
GROUP BY group_id
HAVING pair_count > 1
