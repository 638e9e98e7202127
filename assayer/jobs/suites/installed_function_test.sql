WITH RECURSIVE
numbered AS MATERIALIZED (
    SELECT suite_id, case_name, epoch_us(expected) AS expected_us,
           epoch_ms(date_trunc('millisecond', timezone('UTC', created_at))) AS start_ms,
           row_number() OVER (PARTITION BY suite_id, case_name ORDER BY row_id) AS step
    FROM test_case_rows
    WHERE created_at IS NOT NULL
),
walk(extension_days, suite_id, case_name, row_count, step, expected_us, expire_ms) AS (
    SELECT unnest([30, 31])::BIGINT, suite_id, case_name, row_count, 0::BIGINT, NULL::BIGINT, NULL::BIGINT
    FROM (SELECT suite_id, case_name, count(*) AS row_count FROM test_case_rows GROUP BY ALL)
    UNION ALL
    SELECT w.extension_days, n.suite_id, n.case_name, w.row_count, n.step, n.expected_us,
           CASE WHEN n.start_ms <= w.expire_ms THEN w.expire_ms + w.extension_days * 86400000
                ELSE n.start_ms + 2592000000 END
    FROM walk w JOIN numbered n ON n.suite_id = w.suite_id AND n.case_name = w.case_name AND n.step = w.step + 1
)
SELECT extension_days, suite_id, 'UDF ' || case_name AS test_id,
       count(*) FILTER (expected_us <> expire_ms * 1000) > 0 AS isFailed, row_count,
       count(*) FILTER (expected_us <> expire_ms * 1000) AS violations, max(expire_ms) AS last_expire_ms
FROM walk
GROUP BY extension_days, suite_id, case_name, row_count
