WITH entered AS MATERIALIZED (FROM ${applied_corrections}),
edited AS MATERIALIZED (
    SELECT segment, block, metric, side, coalesce(entered.metric_value, last.metric_value) AS metric_value
    FROM ${last_snapshot} last FULL JOIN entered USING (segment, block, metric, side)
    UNION ALL
    SELECT segment, 'marker', 'stamp', 'new', NULL
    FROM (SELECT segment FROM published_metrics UNION SELECT segment FROM entered)
)
SELECT refreshed.*, entered.metric_value AS entered
FROM (
    WITH published_metrics AS (SELECT *, 1 AS run_id, TIMESTAMP '2027-01-05 00:00' AS refreshed_at FROM edited)
    SELECT 'all' AS segment, * FROM ${daily_refresh} UNION ALL FROM ${segment_refresh}
) refreshed
LEFT JOIN entered USING (segment, block, metric, side)
