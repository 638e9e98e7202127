WITH both_sides AS (
    SELECT transaction_id, user_id, product_id, created_at, true AS is_purchase FROM purchase_summary
    UNION ALL
    SELECT transaction_id, user_id, product_id, created_at, false FROM payment_transaction
    WHERE translate(pay_status, 'DECLIN', 'declin') IS DISTINCT FROM 'declined'
),
counted AS (
    SELECT transaction_id, count(*) FILTER (is_purchase) AS purchase_rows,
           count(*) FILTER (NOT is_purchase) AS payment_rows, count(DISTINCT created_at) AS distinct_times,
           count(DISTINCT user_id) AS distinct_users, count(DISTINCT product_id) AS distinct_products
    FROM both_sides
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
)
SELECT transaction_id,
       CASE WHEN purchase_rows = 0 THEN 'no_purchase'
            WHEN payment_rows = 0 THEN 'no_payment'
            WHEN distinct_times <> 1 OR distinct_users <> 1 OR distinct_products <> 1 THEN 'conflict' END AS finding,
       purchase_rows, payment_rows, distinct_times, distinct_users, distinct_products
FROM counted
WHERE finding IS NOT NULL
