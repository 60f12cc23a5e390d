SELECT event_name, unit,
       CASE unit WHEN 'total' THEN DATE '2026-07-20' ELSE date_trunc(unit, day)::DATE END AS period_start,
       count(DISTINCT visitor_id) AS visitors
FROM ${launch_events}, unnest(['day', 'week', 'month', 'total']) units(unit)
WHERE visitor_id IS NOT NULL
GROUP BY ALL
