WITH visits AS (
    SELECT visitor_id, date_trunc('week', ts)::DATE AS week, min(week) OVER (PARTITION BY visitor_id) AS cohort_week
    FROM product_events WHERE visitor_id IS NOT NULL AND ts < '2027-01-05 06:00'
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT visitor_id) AS active, cohort_size, active / cohort_size AS share
FROM visits
JOIN (SELECT cohort_week, count(DISTINCT visitor_id) AS cohort_size FROM visits GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
