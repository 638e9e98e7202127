WITH RECURSIVE
-- include: compare_cases.sql
SELECT suite_id, case_name, count(*) AS failing_rows, min(row_id) AS first_row_id,
       first(offset_us ORDER BY row_id) AS first_offset_us, max(abs(offset_us)) AS largest_offset_us,
       count(DISTINCT offset_us) = 1 AS constant_offset
FROM (SELECT *, epoch_us(expected) - epoch_us(expiry) AS offset_us FROM compared WHERE differs)
GROUP BY suite_id, case_name
