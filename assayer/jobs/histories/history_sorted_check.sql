WITH elements AS (
    SELECT history_id, generate_subscripts(purchases, 1) AS element_no, unnest(purchases).created_at AS created_at
    FROM purchase_history
),
judged AS (
    SELECT *, created_at < lag(created_at IGNORE NULLS) OVER (PARTITION BY history_id ORDER BY element_no) AS descends
    FROM elements
)
SELECT history_id, count(element_no) AS element_count, count(element_no) - count(created_at) AS untimed,
       count(*) FILTER (descends) AS descents, min(element_no) FILTER (descends) AS first_descent,
       descents > 0 AS isFailed
FROM purchase_history LEFT JOIN judged USING (history_id)
GROUP BY history_id
