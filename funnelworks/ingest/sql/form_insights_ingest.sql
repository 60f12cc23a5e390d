SELECT segment,
       last(pull_id ORDER BY fetched_at, pull_id) FILTER (opened IS NOT NULL) AS pull_id,
       max(fetched_at) FILTER (opened IS NOT NULL) AS fetched_at,
       last(opened ORDER BY fetched_at, pull_id) FILTER (opened IS NOT NULL) AS opened,
       last(opened IS NULL ORDER BY fetched_at, pull_id) AS stale
FROM ${pulled_opens}
GROUP BY segment
