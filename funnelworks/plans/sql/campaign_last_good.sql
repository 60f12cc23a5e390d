WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY segment, campaign_id ORDER BY fetched_at DESC, pull_id DESC) AS age,
           count(*) OVER (PARTITION BY segment, campaign_id) AS pulls
    FROM api_pulls LEFT JOIN ${good_campaign_totals} USING (pull_id)
    WHERE endpoint = 'campaign_metrics' AND campaign_id IS NOT NULL
)
SELECT segment, campaign_id, CASE WHEN sent IS NOT NULL THEN pull_id END AS pull_id,
       coalesce(sent, 0) AS sent, coalesce(delivered, 0) AS delivered, coalesce(opened, 0) AS opened,
       coalesce(clicked, 0) AS clicked, coalesce(converted, 0) AS converted, coalesce(unsubscribed, 0) AS unsubscribed,
       CASE WHEN ranked.sent IS NULL THEN pulls ELSE age - 1 END AS failures_since
FROM ranked
QUALIFY row_number() OVER (PARTITION BY segment, campaign_id ORDER BY ranked.sent IS NULL, age) = 1
