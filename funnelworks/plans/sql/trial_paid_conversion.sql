WITH checkpoints AS (
    SELECT s.id, landing_source, CASE WHEN trial_end_at IS NULL THEN 'paid' ELSE 'trial' END AS kind,
           date_trunc('month', s.created_at)::DATE AS cohort_month, days_billed::INTEGER AS days_billed,
           coalesce(trial_end_at, s.created_at) + to_days(days_billed::INTEGER) AS due_at
    FROM subscriptions s JOIN ${patients} u ON u.id = s.user_id, range(0, 3000, 30) days(days_billed)
    WHERE s.created_at IS NOT NULL AND due_at < '2027-01-05 06:00'
)
SELECT landing_source, kind, cohort_month, days_billed, count(*) AS due,
       count(*) FILTER (state IS NOT FALSE) AS paying, paying / due AS share
FROM (
    SELECT *, (
        SELECT last(active ORDER BY changed_at, change_id) FROM subscription_changes
        WHERE subscription_id = id AND active IS NOT NULL AND changed_at <= due_at
    ) AS state
    FROM checkpoints
)
GROUP BY landing_source, kind, cohort_month, days_billed
