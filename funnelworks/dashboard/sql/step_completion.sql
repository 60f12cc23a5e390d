SELECT unnest([1, 2, 3, 4]) AS position, unnest(['quiz', 'registration', 'otp', 'name']) AS step,
       unnest([opened, steps['reg_started'], steps['otp_sent'], steps['name_started']]) AS started,
       unnest([completed, accounts, steps['otp_verified'], steps['name_completed']]) AS finished
FROM ${eligibility_report}, ${account_funnel},
     (SELECT map(list(step), list(visitor_days)) AS steps FROM ${onboarding_step_totals})
