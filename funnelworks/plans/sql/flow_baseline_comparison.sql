WITH people AS (SELECT side, email, min(created_at) AS signed_up_at FROM ${compared_patients} GROUP BY ALL),
records AS (
    SELECT side, email, count(*) FILTER (attended) AS held, count(*) FILTER (no_show) AS missed,
           min(epoch_us(starts_at) - epoch_us(signed_up_at)) FILTER (attended AND starts_at >= signed_up_at) AS wait
    FROM people LEFT JOIN ${flagged_meetings} USING (email)
    GROUP BY side, email
)
SELECT side, count(email) AS people,
       coalesce(sum(held), 0)::BIGINT AS attended, coalesce(sum(missed), 0)::BIGINT AS no_shows,
       100 * no_shows / nullif(attended + no_shows, 0) AS no_show_rate,
       median(wait) / 86400e6 AS days_to_consult
FROM (VALUES ('new'), ('old')) sides(side) LEFT JOIN records USING (side)
GROUP BY side
