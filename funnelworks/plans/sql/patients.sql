SELECT * REPLACE (lower(email) AS email)
FROM users
WHERE user_type = 'patient' AND NOT ends_with(lower(email), '@test.example')
