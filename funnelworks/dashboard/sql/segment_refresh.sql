WITH all_users AS MATERIALIZED (FROM users),
all_events AS MATERIALIZED (FROM product_events),
all_responses AS MATERIALIZED (FROM form_responses),
all_pulls AS MATERIALIZED (FROM api_pulls),
all_metrics AS MATERIALIZED (FROM published_metrics),
segments(chosen) AS (
    SELECT segment FROM all_users UNION SELECT segment FROM all_metrics UNION SELECT segment FROM published_trend
)
SELECT chosen AS segment, dashboard.*
FROM (FROM segments WHERE chosen <> 'all'),
LATERAL (
    WITH users AS NOT MATERIALIZED (FROM all_users WHERE segment = chosen),
    product_events AS NOT MATERIALIZED (FROM all_events WHERE segment = chosen),
    form_responses AS NOT MATERIALIZED (FROM all_responses WHERE segment = chosen),
    api_pulls AS NOT MATERIALIZED (SELECT * REPLACE ('all' AS segment) FROM all_pulls p WHERE p.segment = chosen),
    published_metrics AS NOT MATERIALIZED (
        SELECT * REPLACE ('all' AS segment) FROM all_metrics m WHERE m.segment = chosen
    )
    FROM ${daily_refresh}
) dashboard
