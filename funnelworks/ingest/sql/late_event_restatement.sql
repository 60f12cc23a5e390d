SELECT day, event_name,
       count(*) FILTER (punctual) AS first_events, count(DISTINCT visitor_id) FILTER (punctual) AS first_visitors,
       count(*) AS final_events, count(DISTINCT visitor_id) AS final_visitors
FROM (SELECT *, received_at < day + INTERVAL 30 HOUR AS punctual FROM ${launch_events})
GROUP BY day, event_name
HAVING NOT bool_and(punctual)
