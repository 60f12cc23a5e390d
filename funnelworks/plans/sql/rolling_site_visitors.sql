SELECT d.day,
       count(DISTINCT visitor_id) FILTER (v.day > d.day - 7) AS visitors_7d,
       count(DISTINCT visitor_id) FILTER (v.day > d.day - 28) AS visitors_28d,
       count(DISTINCT visitor_id) AS visitors_to_date
FROM ${launch_days} d
LEFT JOIN (SELECT DISTINCT day, visitor_id FROM ${launch_events} WHERE event_name = 'Landing view') v ON v.day <= d.day
GROUP BY d.day
