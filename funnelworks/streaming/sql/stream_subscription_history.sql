WITH states AS (
    SELECT subscription_id, changed_at, arg_max(active, change_id) AS active
    FROM subscription_changes
    WHERE subscription_id IS NOT NULL AND active IS NOT NULL AND changed_at IS NOT NULL
    GROUP BY ALL
)
SELECT subscription_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY subscription_id ORDER BY changed_at) AS valid_to, active
FROM (FROM states QUALIFY active IS DISTINCT FROM lag(active) OVER (PARTITION BY subscription_id ORDER BY changed_at))
