SELECT day, count(DISTINCT visitor_id) AS web
FROM ${launch_events} WHERE event_name = 'Landing view' AND visitor_id IS NOT NULL GROUP BY day
