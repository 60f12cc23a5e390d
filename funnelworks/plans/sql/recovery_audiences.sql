WITH members AS (FROM ${trial_cohort_members} WHERE email <> '')
SELECT CASE stuck_reason WHEN 'never' THEN 'booking' WHEN 'noshow' THEN 'no_show' ELSE 'reschedule' END AS audience,
       email, user_id
FROM members WHERE bucket = 'stuck'
UNION ALL
SELECT 'app_install', email, user_id
FROM members JOIN ${consult_verdicts} USING (user_id) ANTI JOIN device_tokens USING (user_id)
WHERE verdict = 'qual'
UNION ALL
SELECT 'pre_renewal', email, s.user_id
FROM members JOIN subscriptions s ON s.id = subscription_id
WHERE s.active AND trial_end_at >= '2027-01-05 06:00' AND trial_end_at < '2027-01-08 06:00'
