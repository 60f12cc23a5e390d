WITH runs AS (
    SELECT segment, run_id, lag(run_id) OVER (PARTITION BY segment ORDER BY run_id) AS previous_run_id
    FROM ${finished_runs}
),
later AS (SELECT *, 1 AS present FROM runs JOIN ${run_values} USING (segment, run_id)),
earlier AS (
    SELECT v.* REPLACE (r.run_id AS run_id), 1 AS present
    FROM runs r JOIN ${run_values} v ON v.segment = r.segment AND v.run_id = r.previous_run_id
),
differences AS (
    SELECT segment, run_id,
           CASE WHEN earlier.present IS NULL THEN 'added' WHEN later.present IS NULL THEN 'removed'
                WHEN earlier.metric_value IS DISTINCT FROM later.metric_value THEN 'changed' END AS kind
    FROM later FULL JOIN earlier USING (segment, run_id, block, metric, side)
)
SELECT segment, run_id, previous_run_id,
       count(*) FILTER (kind = 'added') AS added, count(*) FILTER (kind = 'removed') AS removed,
       count(*) FILTER (kind = 'changed') AS changed, count(kind) > 0 AS data_changed
FROM runs LEFT JOIN differences USING (segment, run_id)
GROUP BY segment, run_id, previous_run_id
