FROM ${launch_events} WHERE landing_source = 'new_onboarding_flow'
