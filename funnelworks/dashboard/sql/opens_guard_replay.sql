WITH RECURSIVE pulls AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY segment ORDER BY fetched_at, pull_id) AS step FROM ${pulled_opens}
),
replay AS (
    SELECT DISTINCT NULL::BIGINT AS pull_id, segment, NULL::BIGINT AS pulled, NULL::BIGINT AS published,
           NULL::VARCHAR AS status, 0::BIGINT AS step
    FROM pulls
    UNION ALL
    SELECT p.pull_id, p.segment, opened,
           CASE WHEN opened IS NULL OR published > 0 AND opened < published / 2 THEN published ELSE opened END,
           CASE WHEN opened IS NULL THEN 'failed' WHEN published > 0 AND opened < published / 2 THEN 'held'
                ELSE 'accepted' END,
           p.step
    FROM replay r JOIN pulls p ON p.segment = r.segment AND p.step = r.step + 1
)
SELECT * EXCLUDE (step) FROM replay WHERE step > 0
