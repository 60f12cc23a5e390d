WITH segments AS (
    SELECT segment FROM published_metrics UNION SELECT segment FROM published_trend WHERE side = 'new'
),
last_runs AS (FROM ${finished_runs} QUALIFY run_id = max(run_id) OVER (PARTITION BY segment))
SELECT s.segment, l.run_id AS last_run_id, l.refreshed_at,
       date_diff('microsecond', l.refreshed_at, TIMESTAMP '2027-01-05 06:00') / 3600e6 AS hours_old,
       (
           SELECT count(DISTINCT m.run_id) FROM published_metrics m
           WHERE m.segment = s.segment AND (l.run_id IS NULL OR m.run_id > l.run_id)
       ) AS stopped_runs_since,
       (
           SELECT DATE '2027-01-05' - max(trend_date) FROM published_trend t
           WHERE t.segment = s.segment AND side = 'new'
       ) AS trend_days_behind,
       NULL::BIGINT AS kept_values
FROM segments s LEFT JOIN last_runs l ON l.segment = s.segment
