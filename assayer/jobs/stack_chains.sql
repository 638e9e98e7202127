-- Walks each chain of numbered(chain, step, created_at, ...) row by row. The period is 720 hours.
started AS MATERIALIZED (
    SELECT *, epoch_ms(date_trunc('millisecond', timezone('UTC', created_at))) AS start_ms FROM numbered
),
walk(chain, step, previous_ms, latest_ms) AS (
    SELECT DISTINCT chain, 0::BIGINT, NULL::BIGINT, NULL::BIGINT FROM started
    UNION ALL
    SELECT s.chain, s.step, w.latest_ms,
           CASE WHEN s.start_ms IS NULL THEN w.latest_ms ELSE greatest(s.start_ms, w.latest_ms) + 2592000000 END
    FROM walk w JOIN started s ON s.chain = w.chain AND s.step = w.step + 1
),
stacked AS (
    SELECT s.*, w.previous_ms, CASE WHEN s.start_ms IS NOT NULL THEN w.latest_ms END AS expire_ms
    FROM started s JOIN walk w USING (chain, step)
)
