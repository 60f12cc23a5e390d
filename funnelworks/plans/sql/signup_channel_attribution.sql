SELECT u.id AS user_id, count(t.event_id) AS touches,
       first(channel ORDER BY ts, event_id) FILTER (event_id IS NOT NULL) AS first_channel,
       last(channel ORDER BY ts, event_id) FILTER (event_id IS NOT NULL) AS last_channel
FROM ${flow_accounts} u
LEFT JOIN (SELECT DISTINCT user_id, visitor_id FROM product_events) link ON link.user_id = u.id
LEFT JOIN (FROM ${event_properties} WHERE event_name = 'Landing view' AND channel IS NOT NULL) t
       ON t.visitor_id = link.visitor_id AND ts BETWEEN u.created_at - INTERVAL 30 DAY AND u.created_at
GROUP BY u.id
