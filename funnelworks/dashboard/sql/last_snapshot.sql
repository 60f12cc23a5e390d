SELECT segment, block, metric, side, run_id, metric_value, refreshed_at
FROM (FROM ${finished_runs} QUALIFY run_id = max(run_id) OVER (PARTITION BY segment))
JOIN ${run_values} USING (segment, run_id)
