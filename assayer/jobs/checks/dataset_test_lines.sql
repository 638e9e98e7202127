WITH
-- include: test_production_tables.sql
SELECT table_name, test_id || CASE WHEN violations > 0 THEN 'failed' ELSE 'passed' END AS Test_results FROM tested
