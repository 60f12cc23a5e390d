WITH named AS (
    SELECT segment, pull_id, fetched_at, unnest(json_keys(reply, '$.data.values')) AS event_name,
           unnest(json_extract(reply, '$.data.values.*')) AS counts
    FROM ${parsed_pulls} WHERE endpoint = 'event_series'
),
entries AS (SELECT *, unnest(json_keys(counts)) AS label, unnest(json_extract(counts, '$.*')) AS entry FROM named)
SELECT segment, event_name, try_cast(label AS DATE) AS day, try_cast(entry AS BIGINT) AS n, pull_id
FROM entries
WHERE regexp_full_match(label, '\d{4}-\d\d-\d\d') AND day IS NOT NULL AND json_type(entry) IN ('BIGINT', 'UBIGINT')
QUALIFY row_number() OVER (PARTITION BY segment, event_name, day ORDER BY fetched_at DESC, pull_id DESC) = 1
