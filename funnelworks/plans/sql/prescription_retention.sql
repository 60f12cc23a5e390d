WITH issued AS (
    SELECT patient_id, issued_at::DATE AS day FROM prescriptions
    WHERE patient_id IN (SELECT id FROM ${flow_accounts}) AND issued_at IS NOT NULL
),
periods AS (
    SELECT *, unnest(generate_series(1, DATE '2027-01-05' - first_day))::INT AS period
    FROM (SELECT patient_id, min(day) AS first_day FROM issued GROUP BY patient_id)
),
judged AS (
    SELECT *, EXISTS (
        FROM issued i
        WHERE i.patient_id = p.patient_id AND day - first_day BETWEEN 30 * period - 29 AND 30 * period
    ) AS has_refill
    FROM periods p WHERE first_day + 30 * period < DATE '2027-01-05'
)
SELECT date_trunc('month', first_day)::DATE AS first_month, period,
       count(*) AS mature, count(*) FILTER (has_refill) AS refilled, 100 * refilled / mature AS pct
FROM judged GROUP BY first_month, period
