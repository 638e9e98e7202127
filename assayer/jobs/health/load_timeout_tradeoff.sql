WITH arrivals AS (
    SELECT load_id, epoch_us(received_at) AS arrived_us, count(*) AS copies,
           lead(epoch_us(received_at)) OVER (PARTITION BY load_id ORDER BY received_at) AS next_us
    FROM purchase_summary
    WHERE load_id IS NOT NULL AND received_at IS NOT NULL
    GROUP BY load_id, received_at
),
due AS (
    SELECT timeout_minutes, load_id, min(arrived_us) + timeout_minutes * 60000000 AS due_us
    FROM arrivals, (VALUES (1::BIGINT), (5), (15), (60), (360), (1440)) AS settings(timeout_minutes)
    WHERE next_us IS NULL OR next_us > arrived_us + timeout_minutes * 60000000
    GROUP BY timeout_minutes, load_id
),
counted AS (
    SELECT timeout_minutes, due_us - min(arrived_us) AS wait_us, sum(copies) AS total,
           sum(copies) FILTER (arrived_us <= due_us) AS in_time
    FROM due JOIN arrivals USING (load_id)
    GROUP BY timeout_minutes, load_id, due_us
)
SELECT timeout_minutes, count(*) AS loads, count(*) FILTER (in_time < total) AS cut_loads,
       sum(in_time)::BIGINT AS row_count, sum(total - in_time)::BIGINT AS late_rows,
       (sum(wait_us) // (1000000 * count(*)))::BIGINT AS mean_wait_seconds
FROM counted
GROUP BY timeout_minutes
