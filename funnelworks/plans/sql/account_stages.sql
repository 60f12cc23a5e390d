SELECT u.*,
       u.id IN (SELECT user_id FROM subscriptions WHERE trial_end_at IS NOT NULL) AS has_trial,
       u.id IN (SELECT user_id FROM subscriptions WHERE trial_end_at IS NOT NULL AND active) AS has_active,
       u.id IN (SELECT user_id FROM subscriptions WHERE trial_end_at IS NOT NULL AND NOT active) AS has_cancelled,
       u.email IN (SELECT m.email FROM ${flagged_meetings} m) AS has_booked,
       u.email IN (SELECT m.email FROM ${flagged_meetings} m WHERE attended) AS has_attended,
       u.id IN (SELECT patient_id FROM prescriptions WHERE issued_at IS NOT NULL) AS has_prescription,
       u.id IN (SELECT user_id FROM device_tokens) AS has_app
FROM ${patients} u
WHERE u.created_at >= '2026-07-20'
