WITH requests(request_id, event_name, first_day, last_day, unit) AS (VALUES
    (1, 'lead form page view', DATE '2026-07-20', DATE '2027-01-05', 'day'),
    (2, 'Landing view', '2026-05-01', '2027-01-05', 'month'),
    (3, 'web registration started', '2026-08-05', '2026-11-19', 'week'),
    (4, 'web otp sent', '2026-11-09', '2026-11-30', 'hour')
),
hits AS (
    SELECT request_id, date_trunc(unit, ts) AS period_start, CASE
        WHEN request_id = 1 AND landing_source = 'new_onboarding_flow' THEN event_id
        WHEN request_id = 2 OR request_id = 3 AND platform = 'android' AND channel = 'social' THEN visitor_id
        WHEN request_id = 4 AND segment = 'direct'
             AND (CASE WHEN json_valid(props) THEN props END -> '$.app.version') = '"3.6"' THEN event_id
        END AS counted
    FROM ${event_properties} JOIN requests USING (event_name)
    WHERE ts::DATE BETWEEN first_day AND last_day
    UNION ALL
    SELECT request_id, date_trunc(unit, unnest(range(first_day, last_day + 1, INTERVAL 1 HOUR))), NULL FROM requests
)
SELECT request_id, period_start, count(DISTINCT counted) AS n FROM hits GROUP BY ALL
