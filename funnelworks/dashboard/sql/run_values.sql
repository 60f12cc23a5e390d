SELECT segment, run_id, block, metric, side, max(metric_value) FILTER (isfinite(metric_value)) AS metric_value
FROM published_metrics WHERE block <> 'marker'
GROUP BY segment, run_id, block, metric, side
