WITH RECURSIVE walk AS (
    SELECT id, id AS root_id, 0 AS depth, starts_at AS first_start
    FROM meetings m WHERE NOT EXISTS (FROM meetings p WHERE p.id = m.rescheduled_from)
    UNION ALL
    SELECT m.id, root_id, depth + 1, first_start FROM walk JOIN meetings m ON m.rescheduled_from = walk.id
)
SELECT id AS meeting_id, root_id, depth, date_diff('microsecond', first_start, starts_at) / 3600e6 AS slip_hours
FROM meetings LEFT JOIN walk USING (id)
