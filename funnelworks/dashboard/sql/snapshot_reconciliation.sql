WITH sums AS (
    SELECT segment, measure, sum(n)::BIGINT AS daily_sum
    FROM published_trend UNPIVOT (n FOR measure IN (ld, el, ac, tr, bk, md, rx))
    WHERE side = 'new' AND trend_date >= '2026-07-20'
    GROUP BY segment, measure
)
SELECT segment, measure, stage, coalesce(daily_sum, 0) AS daily_sum, metric_value AS total,
       abs(coalesce(daily_sum, 0) - total) > 2 AND abs(coalesce(daily_sum, 0) - total) > total * 0.02 AS warn
FROM ${last_snapshot} JOIN ${measure_stages} ON metric = stage LEFT JOIN sums USING (segment, measure)
WHERE block = 'funnel' AND side = 'new' AND metric_value IS NOT NULL
