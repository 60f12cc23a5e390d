WITH fresh AS (
    SELECT day AS trend_date, max(COLUMNS(* EXCLUDE day))
    FROM (
        FROM ${form_views_daily}
        UNION ALL BY NAME FROM ${site_visitors_daily}
        UNION ALL BY NAME FROM ${daily_leads}
        UNION ALL BY NAME FROM ${daily_milestones}
    )
    GROUP BY day
),
updates AS (
    SELECT 'new' AS side, * REPLACE (
        CASE WHEN max(op) OVER () > 0 THEN coalesce(op, 0) END AS op,
        CASE WHEN max(web) OVER () > 0 THEN coalesce(web, 0) END AS web,
        CASE WHEN max(ld) OVER () > 0 THEN coalesce(ld, 0) END AS ld,
        CASE WHEN max(el) OVER () > 0 THEN coalesce(el, 0) END AS el
    ) FROM fresh
),
padded AS (
    FROM (
        SELECT * EXCLUDE (segment), 1 AS priority FROM published_trend WHERE segment = 'all'
        UNION ALL SELECT trend_date, unnest(['old', 'new']), 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 2 FROM fresh
    )
    QUALIFY row_number() OVER (PARTITION BY trend_date, side ORDER BY priority) = 1
)
SELECT trend_date, side,
       coalesce(u.op, p.op) AS op, coalesce(u.web, p.web) AS web, coalesce(u.ld, p.ld) AS ld,
       coalesce(u.el, p.el) AS el, coalesce(u.ac, p.ac) AS ac, acr, coalesce(u.tr, p.tr) AS tr,
       coalesce(u.bk, p.bk) AS bk, coalesce(u.md, p.md) AS md, coalesce(u.rx, p.rx) AS rx
FROM padded p LEFT JOIN updates u USING (trend_date, side)
