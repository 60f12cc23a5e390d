SELECT day, count(*) AS ld, count(*) FILTER (bucket = 'eligible') AS el
FROM ${judged_leads} WHERE day IS NOT NULL GROUP BY day
