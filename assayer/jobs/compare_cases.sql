-- Every case row with its computed expiry and both kinds of comparison, as compared.
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY suite_id, case_name) AS chain,
           row_number() OVER (PARTITION BY suite_id, case_name ORDER BY row_id) AS step
    FROM test_case_rows
),
-- include: stack_chains.sql
, compared AS (
    SELECT *, make_timestamptz(expire_ms * 1000) AS expiry,
           coalesce(expiry <> expected, false) AS differs,
           expiry IS DISTINCT FROM expected AS differs_null_safe
    FROM stacked
)
