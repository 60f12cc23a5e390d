SELECT DISTINCT *, ts::DATE AS day
FROM product_events
WHERE event_name IS NOT NULL AND ts::DATE BETWEEN '2026-07-20' AND '2027-01-05'
