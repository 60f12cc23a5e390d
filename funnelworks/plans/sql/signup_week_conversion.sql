SELECT date_trunc('week', created_at)::DATE AS signup_week, milestone, horizon_days,
       count(*) FILTER (deadline <= '2027-01-05 06:00') AS mature,
       count(*) FILTER (deadline <= '2027-01-05 06:00' AND reached_at <= deadline) AS reached,
       100 * reached / nullif(mature, 0) AS pct
FROM (
    SELECT *, created_at + to_days(horizon_days) AS deadline
    FROM ${milestone_times}, (VALUES (1), (7), (14), (30)) horizons(horizon_days)
)
GROUP BY 1, 2, 3
