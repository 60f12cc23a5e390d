SELECT from_event, to_event, count(*) AS transitions, count(DISTINCT visitor_id) AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share
FROM (
    SELECT visitor_id, event_name AS from_event,
           lead(event_name) OVER (PARTITION BY visitor_id ORDER BY ts, event_id) AS to_event
    FROM ${launch_events} WHERE visitor_id IS NOT NULL
)
GROUP BY from_event, to_event
