WITH waits AS (
    SELECT landing_source, created_at,
           (SELECT min(starts_at) FROM ${flagged_meetings} m
            WHERE m.email = u.email AND attended AND starts_at >= u.created_at) AS seen_at
    FROM ${patients} u WHERE created_at < '2027-01-05 06:00'
),
counts AS (
    SELECT landing_source,
           (date_diff('microsecond', created_at, coalesce(seen_at, '2027-01-05 06:00')) // 86400000000)::INT AS days,
           sum(count(*)) OVER (PARTITION BY landing_source ORDER BY days DESC)::BIGINT AS at_risk,
           count(seen_at) AS consults, count(*) - count(seen_at) AS censored
    FROM waits GROUP BY landing_source, days
)
SELECT *, product(1 - consults / at_risk) OVER (PARTITION BY landing_source ORDER BY days) AS waiting_share
FROM counts
