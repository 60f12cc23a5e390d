SELECT day, count(*) AS op
FROM ${flow_events} WHERE event_name IN ('Lead form page view', 'lead form page view') GROUP BY day
