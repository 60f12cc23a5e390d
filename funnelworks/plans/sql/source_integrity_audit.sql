WITH flaws AS (
    SELECT 'users' AS table_name, MAP {
        'email_missing': coalesce(email, '') = '',
        'email_padded': email LIKE ' %' OR email LIKE '% ',
        'email_shared': email <> '' AND count(*) OVER (PARTITION BY lower(email)) > 1
    } AS checks FROM users
    UNION ALL
    SELECT 'subscriptions', MAP {'user_unknown': u.id IS NULL, 'before_signup': s.created_at < u.created_at}
    FROM subscriptions s LEFT JOIN users u ON u.id = s.user_id
    UNION ALL
    SELECT 'prescriptions', MAP {'user_unknown': (patient_id IN (SELECT id FROM users)) IS NOT TRUE} FROM prescriptions
    UNION ALL
    SELECT 'device_tokens', MAP {'user_unknown': (user_id IN (SELECT id FROM users)) IS NOT TRUE} FROM device_tokens
    UNION ALL
    SELECT 'health_profiles', MAP {
        'user_unknown': (user_id IN (SELECT id FROM users)) IS NOT TRUE,
        'several_live': deleted_at IS NULL AND count(user_id) FILTER (deleted_at IS NULL) OVER (PARTITION BY user_id) > 1
    } FROM health_profiles
    UNION ALL
    SELECT 'meetings', MAP {
        'email_unknown': (lower(user_email) IN (SELECT lower(email) FROM users)) IS NOT TRUE,
        'state_unknown': (state IN ('scheduled', 'canceled', 'pending')) IS NOT TRUE,
        'no_show_before_start': user_no_show_at < starts_at
    } FROM meetings
),
names AS (
    SELECT table_name, unnest(check_names) AS check_name
    FROM (VALUES
        ('users', ['email_missing', 'email_padded', 'email_shared']),
        ('subscriptions', ['user_unknown', 'before_signup']),
        ('prescriptions', ['user_unknown']),
        ('device_tokens', ['user_unknown']),
        ('health_profiles', ['user_unknown', 'several_live']),
        ('meetings', ['email_unknown', 'state_unknown', 'no_show_before_start'])
    ) t(table_name, check_names)
)
SELECT table_name, check_name, count(*) FILTER (checks[check_name]) AS failed, count(checks) AS total
FROM names LEFT JOIN flaws USING (table_name)
GROUP BY table_name, check_name
