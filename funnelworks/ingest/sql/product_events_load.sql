SELECT CASE WHEN ts IS NULL THEN 'no_time' WHEN coalesce(event_name, '') = '' THEN 'no_name'
            ELSE 'loaded' END AS outcome,
       ts::DATE AS day, count(DISTINCT event_id) AS events, count(*) - events AS extra_copies
FROM product_events
GROUP BY outcome, day
