WITH days AS (
    SELECT segment, trend_date, any_value(measures) FILTER (side = 'old') AS o,
           any_value(measures) FILTER (side = 'new') AS n
    FROM (SELECT *, struct_pack(op, ld, el, ac, acr, tr, bk, md, rx, web) AS measures FROM published_trend)
    GROUP BY segment, trend_date
)
SELECT segment, 'trend' AS block, count(*) AS entries,
       to_json(list({d: trend_date, o: o, n: n} ORDER BY trend_date))::VARCHAR AS payload
FROM days GROUP BY segment
UNION ALL
SELECT 'all', 'email', count(*), coalesce(to_json(list({
    id: campaign_id, n: campaign_name, d: description, sent: sent, dl: delivered,
    o: opened, c: clicked, cv: converted, u: unsubscribed
} ORDER BY journey_position, campaign_id))::VARCHAR, '[]')
FROM ${campaign_report}
