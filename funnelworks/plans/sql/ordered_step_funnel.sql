WITH RECURSIVE steps(position, event_name) AS (VALUES
    (1, 'Lead form page view'), (1, 'lead form page view'), (2, 'web registration started'),
    (3, 'web registration completed'), (4, 'name collection on web started'), (5, 'name collection on web completed')
),
passes AS (SELECT visitor_id, position, ts FROM ${flow_events} JOIN steps USING (event_name) WHERE visitor_id IS NOT NULL),
reached AS (
    SELECT visitor_id, 1 AS position, min(ts) AS began, NULL::TIMESTAMP AS prior, min(ts) AS ts
    FROM passes WHERE position = 1 GROUP BY visitor_id
    UNION ALL
    SELECT r.visitor_id, p.position, began, r.ts, min(p.ts)
    FROM reached r JOIN passes p ON p.visitor_id = r.visitor_id AND p.position = r.position + 1
    WHERE p.ts BETWEEN r.ts AND began + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT position, count(visitor_id) AS visitors, median(date_diff('microsecond', prior, ts)) / 1e6 AS median_seconds
FROM (SELECT DISTINCT position FROM steps) LEFT JOIN reached USING (position)
GROUP BY position
