SELECT segment, date_trunc('month', trend_date)::DATE AS month_start, measure,
       coalesce(sum(n) FILTER (side = 'new'), 0)::BIGINT AS new_total,
       coalesce(sum(n) FILTER (side = 'old'), 0)::BIGINT AS old_total,
       100 * (new_total - old_total) / nullif(old_total, 0) AS change_pct
FROM published_trend UNPIVOT INCLUDE NULLS (n FOR measure IN (op, web, ld, el, ac, acr, tr, bk, md, rx))
WHERE trend_date >= '2026-07-20' AND side IN ('new', 'old')
GROUP BY 1, 2, 3
