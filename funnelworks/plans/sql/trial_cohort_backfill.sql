WITH cutoffs AS (SELECT day, day + INTERVAL 6 HOUR AS cutoff FROM ${launch_days}),
members AS (
    SELECT day, cutoff, email, active
    FROM cutoffs JOIN ${flow_trials} ON created_at >= '2026-07-20' AND created_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY day, email ORDER BY created_at DESC, subscription_id DESC) = 1
),
buckets AS (
    SELECT day,
           CASE WHEN bool_or(starts_at < cutoff AND user_no_show_at IS NULL) THEN 'seen'
                WHEN NOT active THEN 'gone'
                WHEN bool_or(starts_at >= cutoff) THEN 'scheduled'
                ELSE 'stuck' END AS bucket
    FROM members LEFT JOIN (FROM meetings WHERE state = 'scheduled') m
      ON lower(user_email) = email AND m.created_at < cutoff
    GROUP BY day, email, active
)
SELECT day, count(bucket) AS trials,
       count(*) FILTER (bucket = 'seen') AS seen, count(*) FILTER (bucket = 'scheduled') AS scheduled,
       count(*) FILTER (bucket = 'stuck') AS stuck, count(*) FILTER (bucket = 'gone') AS gone
FROM cutoffs LEFT JOIN buckets USING (day)
GROUP BY day
