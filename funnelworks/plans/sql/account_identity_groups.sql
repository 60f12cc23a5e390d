WITH RECURSIVE holdings AS (
    SELECT id, 'email ' || lower(email) AS thing FROM users WHERE email <> ''
    UNION
    SELECT user_id, 'device ' || token FROM device_tokens WHERE token <> '' AND user_id IN (SELECT id FROM users)
),
links AS (SELECT DISTINCT a.id AS one, b.id AS other FROM holdings a JOIN holdings b USING (thing)),
reach AS (
    SELECT id AS user_id, id AS reached FROM users
    UNION
    SELECT user_id, other FROM reach JOIN links ON one = reached
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
