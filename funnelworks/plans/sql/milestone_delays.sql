SELECT segment, milestone, date_diff('microsecond', users.created_at, reached_at) / 3600e6 AS hours
FROM ${milestone_times} JOIN users ON id = user_id
WHERE hours >= 0
