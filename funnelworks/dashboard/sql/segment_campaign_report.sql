SELECT segment, campaigns.*,
       coalesce(sent, 0) AS sent, coalesce(delivered, 0) AS delivered,
       coalesce(opened, 0) AS opened, coalesce(clicked, 0) AS clicked,
       coalesce(converted, 0) AS converted, coalesce(unsubscribed, 0) AS unsubscribed,
       sent IS NOT NULL AS ok
FROM (
    SELECT segment FROM users UNION SELECT segment FROM api_pulls
    UNION SELECT segment FROM published_metrics UNION SELECT segment FROM published_trend
)
JOIN campaigns ON segment <> 'all'
LEFT JOIN (
    SELECT segment, campaign_id, last(pull_id ORDER BY fetched_at, pull_id) AS pull_id
    FROM api_pulls WHERE endpoint = 'campaign_metrics' GROUP BY segment, campaign_id
) USING (segment, campaign_id)
LEFT JOIN ${good_campaign_totals} USING (pull_id)
