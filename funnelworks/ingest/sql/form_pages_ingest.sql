SELECT pull_id, item_index, token, submitted_at,
       CASE WHEN regexp_matches(submitted_at, '^\d{4}-\d\d-\d\d') THEN try_cast(submitted_at[:10] AS DATE) END AS day,
       answer_count, variable_count
FROM ${pulled_responses}
WHERE day IS NULL OR day >= '2026-07-20'
