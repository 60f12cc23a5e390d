WITH newest AS (
    FROM ${parsed_pulls} WHERE segment = 'all' AND endpoint IN ('form_insights', 'campaign_metrics')
    QUALIFY row_number() OVER (PARTITION BY endpoint, campaign_id ORDER BY fetched_at DESC, pull_id DESC) = 1
),
funnel AS MATERIALIZED (FROM ${full_funnel}),
fresh AS (UNPIVOT (FROM ${eligibility_report}, ${account_funnel}) ON COLUMNS(*) INTO NAME stage VALUE n),
sums AS (
    SELECT measure, coalesce(sum(n), 0) AS n
    FROM ${daily_trend} UNPIVOT INCLUDE NULLS (n FOR measure IN (ld, el, ac, tr, bk, md, rx))
    WHERE side = 'new' AND trend_date >= '2026-07-20' GROUP BY measure
)
SELECT 'SOURCE' AS kind, endpoint AS subject, count(*)::DOUBLE AS observed, 0::DOUBLE AS expected,
       left(last(error_text ORDER BY fetched_at, pull_id), 140) AS error,
       printf('%s: %d of the newest pulls failed', endpoint, count(*)) AS message
FROM newest WHERE reply IS NULL GROUP BY endpoint
UNION ALL
SELECT 'SANITY', stage, n, metric_value, NULL, printf('%s: counted only %d; kept %.0f', stage, n, metric_value)
FROM funnel JOIN fresh USING (stage) WHERE held
UNION ALL
SELECT 'INVARIANT', stage, n, metric_value, NULL,
       printf('%s: the days add up to %d, not %.0f', stage, n::BIGINT, metric_value)
FROM funnel JOIN ${measure_stages} USING (stage) JOIN sums USING (measure)
WHERE abs(n - metric_value) > 2 AND abs(n - metric_value) > metric_value * 0.02
