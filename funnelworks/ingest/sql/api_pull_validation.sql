SELECT pull_id, endpoint,
       CASE WHEN http_status IS NULL THEN 'no_reply'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN reply IS NULL THEN 'not_json'
            WHEN endpoint = 'form_pages' AND json_type(reply, '$.items') = 'ARRAY'
              OR endpoint = 'form_insights' AND json_type(reply, '$.form.platforms') = 'ARRAY'
              OR endpoint = 'event_series' AND json_type(reply, '$.data.values') = 'OBJECT'
              OR endpoint = 'campaign_metrics' AND json_type(reply, '$.metric.series') = 'OBJECT' THEN 'ok'
            ELSE 'no_data' END AS outcome,
       http_status IS NULL OR http_status IN (429, 500, 502, 503, 504) AS retryable,
       left(error_text, 140) AS error
FROM ${parsed_pulls}
