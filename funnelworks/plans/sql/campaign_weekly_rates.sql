WITH weeks AS (
    SELECT segment, campaign_id, date_trunc('week', day)::DATE AS week,
           coalesce(sum(COLUMNS(* EXCLUDE (segment, campaign_id, day))), 0)::BIGINT
    FROM ${campaign_history_upsert} GROUP BY ALL
)
SELECT *,
       100 * delivered / nullif(sent, 0) AS delivery_pct,
       100 * opened / nullif(delivered, 0) AS open_pct,
       100 * clicked / nullif(delivered, 0) AS click_pct,
       100 * converted / nullif(delivered, 0) AS conversion_pct,
       100 * unsubscribed / nullif(delivered, 0) AS unsubscribe_pct
FROM (SELECT * EXCLUDE (attempted) REPLACE (IF(sent = 0, attempted, sent) AS sent) FROM weeks)
