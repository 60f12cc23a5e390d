WITH all_users AS MATERIALIZED (FROM users),
all_events AS MATERIALIZED (FROM product_events),
all_responses AS MATERIALIZED (FROM form_responses),
all_trends AS MATERIALIZED (FROM published_trend),
segments(chosen) AS (SELECT segment FROM all_users UNION SELECT segment FROM all_trends)
SELECT chosen AS segment, trend.*
FROM (FROM segments WHERE chosen <> 'all'),
LATERAL (
    WITH users AS NOT MATERIALIZED (FROM all_users WHERE segment = chosen),
    product_events AS NOT MATERIALIZED (FROM all_events WHERE segment = chosen),
    form_responses AS NOT MATERIALIZED (FROM all_responses WHERE segment = chosen),
    published_trend AS NOT MATERIALIZED (SELECT * REPLACE ('all' AS segment) FROM all_trends t WHERE t.segment = chosen)
    FROM ${daily_trend}
) trend
