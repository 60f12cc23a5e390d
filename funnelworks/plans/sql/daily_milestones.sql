SELECT day,
       count(*) FILTER (measure = 'ac') AS ac, count(*) FILTER (measure = 'tr') AS tr,
       count(*) FILTER (measure = 'bk') AS bk, count(*) FILTER (measure = 'md') AS md,
       count(*) FILTER (measure = 'rx') AS rx
FROM (
    SELECT day, NULL AS measure FROM ${launch_days}
    UNION ALL
    SELECT created_at::DATE, 'ac' FROM ${flow_accounts}
    UNION ALL
    SELECT s.created_at::DATE, 'tr' FROM ${flow_accounts} u JOIN subscriptions s ON s.user_id = u.id
    WHERE trial_end_at IS NOT NULL GROUP BY u.id, s.created_at::DATE
    UNION ALL
    SELECT min(m.created_at)::DATE, 'bk' FROM ${flow_accounts} JOIN ${flagged_meetings} m USING (email)
    WHERE m.created_at >= '2026-07-20' GROUP BY email
    UNION ALL
    SELECT min(starts_at)::DATE, 'md' FROM ${flow_accounts} JOIN ${flagged_meetings} USING (email)
    WHERE attended AND starts_at >= '2026-07-20' GROUP BY email
    UNION ALL
    SELECT min(issued_at)::DATE, 'rx' FROM ${flow_accounts} u JOIN prescriptions ON patient_id = u.id
    WHERE issued_at >= '2026-07-20' GROUP BY u.id
)
WHERE day BETWEEN '2026-07-20' AND '2027-01-05'
GROUP BY day
