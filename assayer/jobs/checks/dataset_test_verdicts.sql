WITH
-- include: test_production_tables.sql
SELECT table_name, test_id, violations > 0 AS isFailed, violations, NULL::VARCHAR AS info FROM tested
