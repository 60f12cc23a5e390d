WITH all_users AS MATERIALIZED (FROM users)
SELECT chosen AS segment, tree.*
FROM (SELECT DISTINCT segment AS chosen FROM all_users),
LATERAL (
    WITH users AS NOT MATERIALIZED (FROM all_users WHERE segment IS NOT DISTINCT FROM chosen)
    FROM ${trial_cohort}
) tree
