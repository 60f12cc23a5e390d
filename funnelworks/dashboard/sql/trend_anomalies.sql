WITH cells AS (
    SELECT segment, measure, trend_date, observed
    FROM published_trend UNPIVOT (observed FOR measure IN (op, web, ld, el, ac, tr, bk, md, rx))
    WHERE side = 'new' AND trend_date >= '2026-07-20'
),
based AS (
    SELECT c.*, median(p.observed) AS baseline
    FROM cells c JOIN cells p USING (segment, measure)
    WHERE p.trend_date BETWEEN c.trend_date - 14 AND c.trend_date - 1
    GROUP BY ALL HAVING count(*) >= 7
)
SELECT *, CASE WHEN observed < baseline / 2 THEN 'drop' WHEN observed > baseline * 2 THEN 'spike' END AS kind
FROM based WHERE abs(observed - baseline) > 2 AND kind IS NOT NULL
