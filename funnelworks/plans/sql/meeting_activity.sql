SELECT email, count(*) AS meeting_count,
       bool_or(attended) AS attended, bool_or(upcoming) AS upcoming, bool_or(no_show) AS no_show
FROM ${flagged_meetings}
WHERE email IS NOT NULL
GROUP BY email
