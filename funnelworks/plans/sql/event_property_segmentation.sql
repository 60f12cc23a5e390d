SELECT ts::DATE AS day, event_name, channel, count(*) AS events, count(DISTINCT visitor_id) AS visitors
FROM ${event_properties}
WHERE platform = 'ios' AND event_name IS NOT NULL AND ts::DATE BETWEEN '2026-07-20' AND '2027-01-05'
GROUP BY ALL
