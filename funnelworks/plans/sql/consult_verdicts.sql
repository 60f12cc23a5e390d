SELECT m.user_id, m.active, count(p.id) AS live_profiles,
       CASE max(p.qualification_status) WHEN 'qualified' THEN 'qual' WHEN 'unqualified' THEN 'disq'
            ELSE 'none' END AS verdict
FROM ${trial_cohort_members} m
LEFT JOIN (FROM health_profiles WHERE deleted_at IS NULL) p ON p.user_id = m.user_id
WHERE m.bucket = 'seen'
GROUP BY m.user_id, m.active
