WITH sums AS (
    SELECT pull_id, series, CASE WHEN count(n) = count(*) THEN sum(n)::BIGINT END AS total
    FROM ${campaign_series_ingest} GROUP BY pull_id, series
),
totals AS (
    FROM (
        SELECT pull_id, name, CASE WHEN series IS NULL THEN 0 ELSE total END AS total
        FROM (
            SELECT pull_id AS pull, name
            FROM ${parsed_pulls},
                 unnest(['attempted', 'sent', 'delivered', 'opened', 'clicked', 'converted', 'unsubscribed']) t(name)
            WHERE endpoint = 'campaign_metrics' AND json_type(reply, '$.metric.series') = 'OBJECT'
        ) wanted(pull_id, name)
        LEFT JOIN sums s(pull, series, total) ON pull = pull_id AND series = name
    )
    PIVOT (first(total) FOR name IN ('attempted', 'sent', 'delivered', 'opened', 'clicked', 'converted', 'unsubscribed'))
)
FROM (SELECT * EXCLUDE (attempted) REPLACE (CASE sent WHEN 0 THEN attempted ELSE sent END AS sent) FROM totals)
WHERE COLUMNS(*) IS NOT NULL
