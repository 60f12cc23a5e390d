SELECT id AS user_id, created_at,
       (SELECT min(created_at) FROM subscriptions s WHERE s.user_id = u.id AND trial_end_at IS NOT NULL) AS trial_at,
       (SELECT min(created_at) FROM ${flagged_meetings} m WHERE m.email = u.email) AS booking_at,
       (SELECT min(starts_at) FROM ${flagged_meetings} m WHERE m.email = u.email AND attended) AS consult_at,
       (SELECT min(issued_at) FROM prescriptions WHERE patient_id = u.id) AS prescription_at,
       (SELECT min(created_at) FROM device_tokens t WHERE t.user_id = u.id) AS install_at
FROM ${flow_accounts} u
