WITH named(target_table, names) AS (
    VALUES ('purchase_summary', ['user_id', 'product_id', 'transaction_id', 'load_id', 'created_at', 'received_at',
                                 'expire_time_after_purchase']),
           ('payment_transaction', ['transaction_id', 'user_id', 'product_id', 'amount_cents', 'created_at']),
           ('load_log', ['load_id', 'after_load_id', 'declared_rows', 'finished_at'])
),
listed(target_table, cells) AS (
    SELECT 'purchase_summary', [user_id, product_id, transaction_id, load_id, epoch_us(created_at),
                                epoch_us(received_at), epoch_us(expire_time_after_purchase)]
    FROM purchase_summary
    UNION ALL
    SELECT 'payment_transaction', [transaction_id, user_id, product_id, amount_cents, epoch_us(created_at)]
    FROM payment_transaction
    UNION ALL
    SELECT 'load_log', [load_id, after_load_id, declared_rows, epoch_us(finished_at)] FROM load_log
),
places AS (SELECT target_table, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM named),
pairs AS (
    SELECT target_table, x.name AS column_a, y.name AS column_b, x.place AS place_a, y.place AS place_b
    FROM places x JOIN places y USING (target_table)
),
counted AS (
    SELECT target_table, column_a, column_b, cells[place_a] AS a, cells[place_b] AS b, count(*) AS n
    FROM pairs JOIN listed USING (target_table)
    WHERE a IS NOT NULL AND b IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT *, row_number() OVER (PARTITION BY target_table, column_a, column_b, a ORDER BY n DESC) > 1 AS outvoted,
           max(b) OVER (PARTITION BY target_table, column_a, column_b ORDER BY a
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) > b AS overtaken
    FROM counted
),
totals AS (
    SELECT target_table, column_a, column_b, coalesce(sum(n), 0)::BIGINT AS checked_rows,
           if(column_a = column_b, ['unique'], ['dependency', 'order']) AS kinds,
           if(column_a = column_b, [sum(n - 1)], [sum(n) FILTER (outvoted), sum(n) FILTER (overtaken)]) AS offences
    FROM pairs LEFT JOIN judged USING (target_table, column_a, column_b)
    GROUP BY target_table, column_a, column_b
)
SELECT *, checked_rows > 0 AND 20 * offending_rows <= checked_rows AS suggested
FROM (
    SELECT target_table, unnest(kinds) AS check_kind, column_a, nullif(column_b, column_a) AS column_b, checked_rows,
           coalesce(unnest(offences), 0)::BIGINT AS offending_rows
    FROM totals
)
