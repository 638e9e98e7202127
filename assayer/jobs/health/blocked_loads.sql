WITH RECURSIVE
loads AS MATERIALIZED (SELECT *, load_id NOT IN (SELECT load_id FROM purchase_summary) AS fails FROM load_log),
blocked(load_id, failed_load_id, distance) AS (
    SELECT load_id, load_id, 0::BIGINT FROM loads WHERE fails
    UNION ALL
    SELECT waiting.load_id, failed_load_id, distance + 1
    FROM blocked JOIN loads waiting ON waiting.after_load_id = blocked.load_id
    WHERE NOT waiting.fails
)
SELECT * FROM blocked
