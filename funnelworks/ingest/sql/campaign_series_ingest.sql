WITH named AS (
    SELECT pull_id, segment, campaign_id, fetched_at, unnest(json_keys(reply, '$.metric.series')) AS series,
           json_extract(unnest(json_extract(reply, '$.metric.series.*')), '$[*]') AS counts
    FROM ${parsed_pulls} WHERE endpoint = 'campaign_metrics'
),
entries AS (
    SELECT * EXCLUDE (counts), unnest(counts) AS entry, (len(counts) - generate_subscripts(counts, 1))::INT AS days_back
    FROM named
)
SELECT pull_id, series, days_back, segment, campaign_id, fetched_at::DATE - days_back AS day,
       CASE WHEN json_type(entry) IN ('BIGINT', 'UBIGINT') THEN entry::BIGINT END AS n
FROM entries WHERE days_back < 45
