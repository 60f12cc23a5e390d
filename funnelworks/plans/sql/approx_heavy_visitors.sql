SELECT visitor_id, count(*) AS rows_estimate, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM product_events WHERE visitor_id IS NOT NULL
GROUP BY visitor_id
QUALIFY rows_estimate * 1000 >= total_rows
