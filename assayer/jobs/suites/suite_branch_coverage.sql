WITH RECURSIVE
-- include: compare_cases.sql
SELECT suite_id, count(DISTINCT case_name) AS case_count,
       count(*) FILTER (start_ms IS NULL) AS untimed_rows,
       count(start_ms) FILTER (previous_ms IS NULL) AS first_rows,
       count(*) FILTER (start_ms < previous_ms) AS extended_rows,
       count(*) FILTER (start_ms = previous_ms) AS at_expiry_rows,
       count(*) FILTER (start_ms > previous_ms) AS lapsed_rows,
       first_rows > 0 AND extended_rows > 0 AND lapsed_rows > 0 AS fully_covered
FROM compared
GROUP BY suite_id
