FROM (
    SELECT e.segment, e.campaign_id, day, series, n
    FROM ${campaign_series_ingest} e JOIN api_pulls USING (pull_id)
    WHERE n IS NOT NULL AND e.campaign_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY e.segment, e.campaign_id, day, series ORDER BY fetched_at DESC, pull_id DESC
    ) = 1
)
PIVOT (first(n) FOR series IN ('attempted', 'sent', 'delivered', 'opened', 'clicked', 'converted', 'unsubscribed'))
WHERE coalesce(attempted, sent, delivered, opened, clicked, converted, unsubscribed) IS NOT NULL
