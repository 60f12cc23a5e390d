SELECT segment, block, metric, side, last(metric_value ORDER BY entered_at, correction_id) AS metric_value
FROM metric_corrections
LEFT JOIN (SELECT DISTINCT segment, refreshed_at FROM ${last_snapshot}) USING (segment)
WHERE isfinite(metric_value) AND block <> 'marker'
  AND entered_at < '2027-01-05 06:00' AND (refreshed_at IS NULL OR entered_at >= refreshed_at)
  AND segment IN (
      SELECT 'all' UNION SELECT segment FROM users
      UNION SELECT segment FROM published_metrics UNION SELECT segment FROM published_trend
  )
GROUP BY segment, block, metric, side
