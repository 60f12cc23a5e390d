SELECT day, strftime(day, '%m-%d') AS label,
       count(DISTINCT event_id) FILTER (
           landing_source = 'new_onboarding_flow' AND event_name IN ('Lead form page view', 'lead form page view')
       ) AS op,
       count(DISTINCT visitor_id) FILTER (event_name = 'Landing view') AS web
FROM ${launch_days}
-- Madrid is two hours ahead of UTC until summer time ends, and one hour from then on.
LEFT JOIN product_events ON day = (ts + to_hours(CASE WHEN ts < '2026-10-25 01:00' THEN 2 ELSE 1 END))::DATE
GROUP BY day
