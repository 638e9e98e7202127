WITH rules AS (
    SELECT *,
           ['user_id', 'product_id', 'expire_time_after_purchase', 'transaction_id', 'created_at', 'received_at',
            'load_id'] AS names,
           list_position(names, column_a) AS a_at, list_position(names, column_b) AS b_at
    FROM check_rules
    WHERE target_table = 'purchase_summary'
),
-- Each row once per rule, with the two values that the rule names, as integers.
picked AS (
    SELECT load_id, rule_id, fields[a_at] AS a, fields[b_at] AS b
    FROM rules, (
        SELECT load_id,
               [user_id, product_id, epoch_us(expire_time_after_purchase), transaction_id, epoch_us(created_at),
                epoch_us(received_at), load_id] AS fields
        FROM purchase_summary
    )
),
compared AS (
    SELECT *, row_number() OVER same_a = 1 AS stands_for_a, count(*) OVER same_a AS rows_of_a,
           count(DISTINCT b) OVER same_a AS values_of_b,
           rank() OVER (PARTITION BY load_id, rule_id ORDER BY a NULLS FIRST, b NULLS FIRST) AS by_a,
           rank() OVER (PARTITION BY load_id, rule_id ORDER BY b NULLS FIRST, a NULLS FIRST) AS by_b
    FROM picked
    WINDOW same_a AS (PARTITION BY load_id, rule_id, a)
),
wanted AS (
    FROM (SELECT load_id FROM purchase_summary UNION SELECT load_id FROM load_log), rules
),
counted AS (
    SELECT load_id, rule_id, test_id,
           CASE WHEN check_kind = 'min_rows' THEN greatest(coalesce(min_rows, 1) - count(by_a), 0)
                WHEN a_at IS NULL THEN NULL
                WHEN check_kind = 'unique' THEN count(*) FILTER (stands_for_a AND rows_of_a > 1)
                WHEN b_at IS NULL THEN NULL
                WHEN check_kind = 'parity' THEN abs(count(DISTINCT a) - count(DISTINCT b))
                WHEN check_kind = 'dependency' THEN count(*) FILTER (stands_for_a AND values_of_b <> 1)
                WHEN check_kind = 'order' THEN count(*) FILTER (by_a <> by_b) END AS violations
    FROM wanted LEFT JOIN compared USING (load_id, rule_id)
    GROUP BY load_id, rule_id, test_id, check_kind, min_rows, a_at, b_at
)
SELECT load_id, rule_id, test_id, violations IS DISTINCT FROM 0 AS isFailed, violations, violations IS NULL AS is_error,
       coalesce(max(violations) OVER (PARTITION BY load_id), 0) = 0 AS forwarded
FROM counted
