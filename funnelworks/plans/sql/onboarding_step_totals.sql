SELECT step, count(visitor_id) AS visitor_days, count(DISTINCT visitor_id) AS visitors
FROM (
    SELECT step, day, visitor_id FROM ${flow_events} JOIN ${onboarding_steps} USING (event_name)
    UNION
    SELECT step, NULL, NULL FROM ${onboarding_steps}
)
GROUP BY step
