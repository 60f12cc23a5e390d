SELECT count(*) AS accounts,
       count(*) FILTER (has_trial) AS trials,
       count(*) FILTER (has_active) AS in_trial,
       count(*) FILTER (has_cancelled) AS cancelled,
       count(DISTINCT email) FILTER (has_booked) AS booked,
       count(DISTINCT email) FILTER (has_attended) AS meeting_done,
       count(*) FILTER (has_prescription) AS prescribed,
       count(*) FILTER (has_app) AS installed
FROM ${account_stages}
WHERE landing_source = 'new_onboarding_flow'
