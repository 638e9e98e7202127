WITH RECURSIVE
elements AS (
    SELECT history_id, generate_subscripts(purchases, 1) AS element_no, unnest(purchases).created_at AS created_at
    FROM purchase_history
),
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY history_id, as_given) AS chain,
           row_number() OVER (
               PARTITION BY history_id, as_given ORDER BY CASE WHEN as_given THEN element_no END, created_at
           ) AS step
    FROM (SELECT *, unnest([true, false]) AS as_given FROM elements WHERE created_at IS NOT NULL)
),
-- include: stack_chains.sql
, finals AS (
    SELECT history_id, count(*) FILTER (as_given) AS timed_elements,
           arg_max(expire_ms, step) FILTER (as_given) AS given_ms,
           arg_max(expire_ms, step) FILTER (NOT as_given) AS sorted_ms
    FROM purchase_history LEFT JOIN stacked USING (history_id)
    GROUP BY history_id
)
SELECT history_id, timed_elements, make_timestamptz(given_ms * 1000) AS given_expiry,
       make_timestamptz(sorted_ms * 1000) AS sorted_expiry, given_ms - sorted_ms AS excess_ms
FROM finals
