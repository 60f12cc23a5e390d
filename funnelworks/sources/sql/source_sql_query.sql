SELECT landing_source, user_type, count(DISTINCT u.id) AS accounts,
       count(DISTINCT s.user_id) AS subscribers, count(s.id) AS subscription_rows
FROM users u LEFT JOIN subscriptions s ON s.user_id = u.id
WHERE u.created_at >= '2026-07-20' AND NOT ends_with(lower(email), '@test.example')
GROUP BY ALL
