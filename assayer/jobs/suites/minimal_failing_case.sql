WITH RECURSIVE
-- include: compare_cases.sql
, runs AS (
    SELECT *, count(*) FILTER (expire_ms = start_ms + 2592000000) OVER (PARTITION BY chain ORDER BY step) AS run,
           count(*) OVER (PARTITION BY chain) AS case_rows
    FROM compared
),
timed AS (
    SELECT *, row_number() OVER (PARTITION BY chain, run ORDER BY step) AS needed FROM runs WHERE start_ms IS NOT NULL
),
shortest AS (
    SELECT chain, run, step AS last_step FROM timed WHERE differs
    QUALIFY row_number() OVER (PARTITION BY chain ORDER BY needed, step) = 1
)
SELECT suite_id, case_name, row_id, transaction_id, created_at, expiry AS expire_time_after_purchase, expected,
       differs AS isFailed, case_rows
FROM timed JOIN shortest USING (chain, run)
WHERE step <= last_step
