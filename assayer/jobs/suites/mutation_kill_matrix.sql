WITH RECURSIVE
numbered AS MATERIALIZED (
    SELECT suite_id, case_name, epoch_us(expected) AS expected_us, epoch_us(created_at) AS exact_us,
           epoch_us(date_trunc('millisecond', timezone('UTC', created_at))) AS floored_us,
           row_number() OVER (PARTITION BY suite_id, case_name ORDER BY row_id) AS step
    FROM test_case_rows
    WHERE created_at IS NOT NULL
),
walk(suite_id, case_name, mutant, step, expected_us, expire_us) AS (
    SELECT suite_id, case_name, unnest(['none', 'extend_31_days', 'never_stack', 'never_lapse', 'keep_micros']),
           0::BIGINT, NULL::BIGINT, NULL::BIGINT
    FROM (SELECT DISTINCT suite_id, case_name FROM test_case_rows)
    UNION ALL
    SELECT n.suite_id, n.case_name, w.mutant, n.step, n.expected_us,
           CASE WHEN w.mutant = 'keep_micros' THEN greatest(n.exact_us, w.expire_us)
                WHEN w.mutant = 'never_stack' OR n.step = 1 THEN n.floored_us
                WHEN w.mutant = 'never_lapse' THEN w.expire_us
                WHEN n.floored_us > w.expire_us THEN n.floored_us
                WHEN w.mutant = 'extend_31_days' THEN w.expire_us + 86400000000
                ELSE w.expire_us END + 2592000000000
    FROM walk w JOIN numbered n ON n.suite_id = w.suite_id AND n.case_name = w.case_name AND n.step = w.step + 1
),
verdicts AS (
    SELECT suite_id, case_name, mutant, count(*) FILTER (expected_us <> expire_us) > 0 AS failed FROM walk GROUP BY ALL
)
SELECT suite_id, mutated.mutant, count(*) FILTER (NOT original.failed) AS passing_cases,
       count(*) FILTER (NOT original.failed AND mutated.failed) AS killing_cases, killing_cases = 0 AS survived
FROM verdicts original JOIN verdicts mutated USING (suite_id, case_name)
WHERE original.mutant = 'none' AND mutated.mutant <> 'none'
GROUP BY suite_id, mutated.mutant
