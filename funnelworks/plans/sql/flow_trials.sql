SELECT u.email, s.id AS subscription_id, s.user_id, s.active, s.created_at, u.created_at AS signed_up_at
FROM subscriptions s JOIN ${patients} u ON u.id = s.user_id
WHERE u.landing_source = 'new_onboarding_flow' AND s.trial_end_at IS NOT NULL
