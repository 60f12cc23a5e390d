SELECT unit, event_name, date_trunc(unit, ts)::TIMESTAMP AS period_start,
       count(*) AS events, count(DISTINCT visitor_id) AS visitors
FROM ${flow_events}, unnest(['hour', 'day', 'week', 'month']) units(unit)
GROUP BY ALL
