WITH measures(measure, event_name) AS (
    FROM ${onboarding_steps}
    UNION ALL VALUES ('op', 'Lead form page view'), ('op', 'lead form page view'), ('web', 'Landing view')
)
SELECT segment, day, COLUMNS(* EXCLUDE (segment, day))::BIGINT
FROM (
    SELECT segment, day, measure, n FROM ${event_series_ingest} JOIN measures USING (event_name)
    WHERE day BETWEEN '2026-07-20' AND '2027-01-05'
)
PIVOT (sum(n) FOR measure IN (
    'op', 'web', 'reg_started', 'otp_sent', 'otp_verified', 'reg_completed', 'name_started', 'name_completed'
))
