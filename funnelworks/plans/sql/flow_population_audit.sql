SELECT id AS user_id, lower(email) AS email_key,
       CASE WHEN email IS NULL THEN 'no_email'
            WHEN ends_with(lower(email), '@test.example') THEN 'test_account'
            WHEN landing_source IS DISTINCT FROM 'new_onboarding_flow' THEN 'other_flow'
            WHEN user_type IS DISTINCT FROM 'patient' THEN 'not_patient'
            WHEN created_at IS NULL OR created_at < '2026-07-20' THEN 'before_launch'
            ELSE 'included' END AS status
FROM users
