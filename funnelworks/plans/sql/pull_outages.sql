WITH checked AS (
    SELECT *,
           count(*) FILTER (outcome = 'ok') OVER so_far AS good_pulls_so_far,
           lead(fetched_at) OVER so_far AS next_fetched_at
    FROM api_pulls JOIN ${api_pull_validation} USING (pull_id, endpoint)
    WINDOW so_far AS (PARTITION BY segment, endpoint, campaign_id, event_name ORDER BY fetched_at, pull_id)
)
SELECT first(pull_id ORDER BY fetched_at, pull_id) AS first_pull_id,
       segment, endpoint, campaign_id, event_name,
       min(fetched_at) AS started_at,
       first(outcome ORDER BY fetched_at, pull_id) AS first_outcome,
       count(*) AS failures,
       bool_and(retryable) AS all_retryable,
       last(next_fetched_at ORDER BY fetched_at, pull_id) AS recovered_at,
       date_diff('microsecond', started_at, recovered_at) / 3600e6 AS hours
FROM checked WHERE outcome <> 'ok'
GROUP BY segment, endpoint, campaign_id, event_name, good_pulls_so_far
