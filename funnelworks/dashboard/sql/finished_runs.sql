SELECT segment, run_id, max(refreshed_at) AS refreshed_at
FROM published_metrics WHERE block = 'marker' AND metric = 'stamp'
GROUP BY segment, run_id
