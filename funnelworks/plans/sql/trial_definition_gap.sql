SELECT email,
       least(count(*) FILTER (created_at >= '2026-07-20'), 1) AS in_cohort,
       count(DISTINCT user_id) FILTER (signed_up_at >= '2026-07-20') AS in_funnel,
       count(DISTINCT (user_id, created_at::DATE))
           FILTER (signed_up_at >= '2026-07-20' AND created_at::DATE BETWEEN '2026-07-20' AND '2027-01-05') AS in_trend
FROM ${flow_trials}
GROUP BY email
HAVING NOT (in_cohort = in_funnel AND in_funnel = in_trend)
