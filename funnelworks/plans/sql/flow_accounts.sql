FROM ${patients} WHERE landing_source = 'new_onboarding_flow' AND created_at >= '2026-07-20'
