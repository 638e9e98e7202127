WITH delivered AS (
    SELECT load_id, count(*) AS all_rows, count(DISTINCT whole_row) AS different_rows
    FROM purchase_summary whole_row
    GROUP BY load_id
)
SELECT load_id, declared_rows, coalesce(all_rows, 0) AS row_count, coalesce(different_rows, 0) AS distinct_rows,
       CASE WHEN load_log.load_id IS NULL THEN 'unlogged'
            WHEN row_count = 0 THEN 'empty'
            WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN row_count < declared_rows THEN 'short'
            WHEN row_count > declared_rows THEN 'surplus'
            ELSE 'ok' END AS outcome
FROM load_log FULL JOIN delivered USING (load_id)
