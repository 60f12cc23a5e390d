WITH outcomes AS (
    UNPIVOT (
        SELECT segment, side,
               EXISTS (FROM subscriptions WHERE user_id = u.id)::INT AS activation,
               EXISTS (FROM meetings WHERE lower(user_email) = u.email)::INT AS booking,
               EXISTS (FROM device_tokens WHERE user_id = u.id)::INT AS app
        FROM ${compared_patients} u WHERE segment IS NOT NULL
    ) ON activation, booking, app INTO NAME outcome VALUE hit
)
SELECT segment, outcome,
       count(*) FILTER (side = 'new') AS new_users, count(*) FILTER (side = 'old') AS old_users,
       avg(hit) FILTER (side = 'new') AS new_rate, avg(hit) FILTER (side = 'old') AS old_rate,
       CASE WHEN min(hit) < max(hit)
            THEN (new_rate - old_rate) / sqrt(avg(hit) * (1 - avg(hit)) * (1 / new_users + 1 / old_users))
       END AS z_score
FROM outcomes
GROUP BY segment, outcome
HAVING new_users > 0 AND old_users > 0
