WITH counted AS (
    SELECT count(*) AS row_count, greatest(1 - count(*), 0) AS min_rows,
           count(*) FILTER (amount_cents < 0) AS "no amount is negative",
           count(*) FILTER (transaction_id IS NULL AND user_id IS NULL) AS "every payment can be traced"
    FROM payment_transaction
    WHERE translate(pay_status, 'CAPTURED', 'captured') = 'captured'
)
SELECT test_id, violations > 0 AS isFailed, violations, row_count, max(violations) OVER () = 0 AS published
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE row_count) INTO NAME test_id VALUE violations)
