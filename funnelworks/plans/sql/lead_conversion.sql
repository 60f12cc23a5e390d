SELECT bucket, count(DISTINCT token) AS leads,
       count(DISTINCT token) FILTER (address IS NOT NULL) AS with_email,
       count(DISTINCT token) FILTER (u.id IS NOT NULL) AS signed_up,
       count(DISTINCT token) FILTER (s.trial_end_at IS NOT NULL) AS with_trial
FROM unnest(['eligible', 'under18', 'contra', 'pregnant', 'bmi_lt27', 'bmi_2729', 'other']) buckets(bucket)
LEFT JOIN (FROM ${judged_leads} WHERE day IS NOT NULL) USING (bucket)
LEFT JOIN users u ON lower(u.email) = address AND u.created_at::DATE BETWEEN day AND day + 7
LEFT JOIN subscriptions s ON s.user_id = u.id
GROUP BY bucket
