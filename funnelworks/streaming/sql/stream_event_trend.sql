SELECT day, 'op' AS measure, op AS n FROM ${form_views_daily}
UNION ALL
SELECT day, 'web', web FROM ${site_visitors_daily}
UNION ALL
SELECT day, step, count(DISTINCT visitor_id)
FROM ${flow_events} JOIN ${onboarding_steps} USING (event_name) WHERE visitor_id IS NOT NULL GROUP BY day, step
