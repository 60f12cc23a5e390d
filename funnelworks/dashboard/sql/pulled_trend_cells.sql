WITH feeds(metric, event_name) AS (
    VALUES ('op', 'Lead form page view'), ('op', 'lead form page view'), ('web', 'Landing view')
),
pulls AS (FROM api_pulls JOIN ${api_pull_validation} USING (pull_id, endpoint) WHERE endpoint = 'event_series'),
working AS (
    SELECT segment, metric FROM pulls JOIN feeds USING (event_name) WHERE outcome = 'ok'
    GROUP BY segment, metric HAVING count(DISTINCT event_name) = CASE metric WHEN 'op' THEN 2 ELSE 1 END
),
counts AS (
    SELECT segment, metric, day AS trend_date, sum(n) AS n
    FROM ${event_series_ingest} JOIN feeds USING (event_name) JOIN working USING (segment, metric)
    WHERE day BETWEEN '2026-07-20' AND '2027-01-05' GROUP BY ALL
)
SELECT segment, 'trend' AS block, metric, 'new' AS side, trend_date,
       CASE WHEN trend_date BETWEEN since AND until THEN coalesce(n, 0) WHEN stored.side IS NULL THEN 0
            WHEN metric = 'op' THEN op ELSE web END::DOUBLE AS metric_value
FROM (SELECT DISTINCT segment, metric, day AS trend_date FROM (SELECT DISTINCT segment FROM pulls), feeds, ${launch_days})
LEFT JOIN counts USING (segment, metric, trend_date)
LEFT JOIN (SELECT segment, metric, min(trend_date) AS since, max(trend_date) AS until FROM counts GROUP BY ALL)
    USING (segment, metric)
LEFT JOIN (FROM published_trend WHERE side = 'new') stored USING (segment, trend_date)
