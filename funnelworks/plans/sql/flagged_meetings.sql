SELECT *, lower(user_email) AS email,
       (state = 'scheduled' AND starts_at < '2027-01-05 06:00' AND user_no_show_at IS NULL) IS TRUE AS attended,
       (state = 'scheduled' AND starts_at >= '2027-01-05 06:00') IS TRUE AS upcoming,
       user_no_show_at IS NOT NULL AS no_show
FROM meetings
