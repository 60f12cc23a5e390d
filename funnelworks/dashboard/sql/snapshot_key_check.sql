WITH required AS (
    SELECT 'funnel' AS block, stage AS metric FROM ${funnel_stages}
    UNION ALL SELECT 'step_started', unnest(['quiz', 'registration', 'otp', 'name'])
    UNION ALL SELECT 'rates', unnest(['form', 'activation', 'booking', 'app'])
    UNION ALL SELECT 'marker', unnest(['cohort', 'quiz', 'quiz_total', 'trend', 'email', 'stamp'])
),
checked AS (
    FROM published_metrics
    JOIN (SELECT segment, max(run_id) AS run_id FROM ${finished_runs} GROUP BY segment) USING (segment, run_id)
    WHERE side = 'new'
)
SELECT segment, block, metric, count(run_id) AS found, 1::BIGINT AS expected
FROM (SELECT DISTINCT segment FROM published_metrics) CROSS JOIN required
LEFT JOIN checked USING (segment, block, metric)
GROUP BY segment, block, metric
HAVING found <> 1
