WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY visitor_id ORDER BY ts, event_id) + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM product_events WHERE visitor_id IS NOT NULL AND ts IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY visitor_id ORDER BY ts, event_id) AS visit FROM marked
)
SELECT visitor_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
       first(event_name ORDER BY ts, event_id) AS entry_event, last(event_name ORDER BY ts, event_id) AS exit_event
FROM numbered
GROUP BY visitor_id, visit
