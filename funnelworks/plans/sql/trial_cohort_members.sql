SELECT email, subscription_id, user_id, active,
       CASE WHEN attended THEN 'seen' WHEN NOT active THEN 'gone' WHEN upcoming THEN 'scheduled'
            ELSE 'stuck' END AS bucket,
       CASE WHEN bucket <> 'stuck' THEN NULL WHEN no_show THEN 'noshow' WHEN meeting_count > 0 THEN 'cancel'
            ELSE 'never' END AS stuck_reason
FROM ${flow_trials} LEFT JOIN ${meeting_activity} USING (email)
WHERE created_at >= '2026-07-20'
QUALIFY row_number() OVER (PARTITION BY email ORDER BY created_at DESC, subscription_id DESC) = 1
