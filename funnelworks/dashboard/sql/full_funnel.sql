WITH fresh AS (
    SELECT unnest(['opened', 'completed', 'eligible', 'not_eligible', 'skipped_otp']) AS stage,
           unnest([opened, completed, eligible, NULL, NULL]) AS n
    FROM ${eligibility_report}
    UNION ALL SELECT step, visitor_days FROM ${onboarding_step_totals}
    UNION ALL SELECT stage, n FROM ${account_funnel} UNPIVOT (n FOR stage IN (
        accounts, trials, in_trial, cancelled, booked, meeting_done, prescribed, installed
    ))
    UNION ALL SELECT 'qualified', CASE WHEN reached > 0 THEN qualified END FROM ${consult_outcomes}
),
guarded AS (
    SELECT stage, n,
           (stage IN ('opened', 'completed', 'eligible', 'accounts', 'trials', 'booked', 'meeting_done')
            AND metric_value > 0 AND n < metric_value / 2) IS TRUE AS held,
           CASE WHEN held THEN trunc(metric_value) ELSE coalesce(n, metric_value) END AS shown
    FROM fresh
    LEFT JOIN (FROM ${last_snapshot} WHERE segment = 'all' AND block = 'funnel' AND side = 'new') ON metric = stage
),
derived AS (
    SELECT stage, held,
           CASE stage
               WHEN 'not_eligible'
               THEN sum(CASE stage WHEN 'completed' THEN shown WHEN 'eligible' THEN -shown END) OVER ()
               WHEN 'skipped_otp'
               THEN greatest(sum(CASE stage WHEN 'reg_completed' THEN n WHEN 'otp_verified' THEN -n END) OVER (), 0)
               ELSE shown
           END AS metric_value
    FROM guarded
)
SELECT position, stage, metric_value, held FROM derived JOIN ${funnel_stages} USING (stage)
