WITH placed AS (
    SELECT epoch_us(received_at) AS arrived_us, epoch_us(created_at) AS created_us,
           created_us - (created_us % 3600000000 + 3600000000) % 3600000000 + 3600000000 AS end_us
    FROM purchase_summary
    WHERE created_at IS NOT NULL AND received_at IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(end_us), max(end_us), 3600000000)) AS end_us FROM placed
),
-- Rows and deadlines on one time line. A window closes at the earliest arrival at or past its deadline.
closed AS (
    SELECT lateness_minutes, end_us, min(arrived_us) OVER (ORDER BY at_us DESC) AS closed_us
    FROM (
        SELECT lateness_minutes, end_us, end_us + lateness_minutes * 60000000 AS at_us
        FROM calendar, (VALUES (0::BIGINT), (5), (15), (60), (360), (1440), (10080)) AS settings(lateness_minutes)
        UNION ALL BY NAME
        SELECT created_us AS at_us, arrived_us FROM placed
    )
    QUALIFY end_us IS NOT NULL
),
counted AS (
    SELECT lateness_minutes, end_us, closed_us, count(arrived_us) AS total,
           count(*) FILTER (arrived_us > closed_us) AS late
    FROM closed LEFT JOIN placed USING (end_us)
    GROUP BY ALL
),
judged AS (
    SELECT *, closed_us IS NOT NULL
              AND max(total - late) OVER (PARTITION BY lateness_minutes ORDER BY end_us) > 0 AS has_verdict
    FROM counted
)
SELECT lateness_minutes, sum(total - late)::BIGINT AS row_count, sum(late)::BIGINT AS late_rows,
       count(*) FILTER (has_verdict) AS closed_windows,
       count(*) FILTER (has_verdict AND total = late) AS failed_windows,
       count(*) FILTER (has_verdict AND total = late AND late > 0) AS false_alarms,
       (sum(closed_us - end_us) FILTER (has_verdict AND total > late)
        // (1000000 * nullif(count(*) FILTER (has_verdict AND total > late), 0)))::BIGINT AS mean_wait_seconds
FROM judged
GROUP BY lateness_minutes
