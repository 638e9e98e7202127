WITH gaps AS (
    SELECT lag(transaction_id) OVER (ORDER BY transaction_id) + 1 AS gap_start, transaction_id - 1 AS gap_end
    FROM (SELECT DISTINCT transaction_id FROM purchase_summary WHERE transaction_id IS NOT NULL)
    QUALIFY gap_start <= gap_end
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_ids, count(DISTINCT transaction_id) AS charged_ids
FROM gaps LEFT JOIN payment_transaction ON transaction_id BETWEEN gap_start AND gap_end
GROUP BY gap_start, gap_end
