SELECT block, metric, side, metric_value
FROM (
    SELECT block, metric, side, metric_value, 2 AS priority FROM ${last_snapshot} WHERE segment = 'all'
    UNION ALL SELECT 'cohort', metric, side, metric_value, 1 FROM ${cohort_tree}
    UNION ALL SELECT 'funnel', stage, 'new', metric_value, 1 FROM ${full_funnel}
    UNION ALL SELECT unnest(['step_started', 'step_finished']), step, 'new', unnest([started, finished]), 1
    FROM ${step_completion}
    UNION ALL SELECT 'rates', rate, 'new', pct, 1 FROM ${conversion_rates}
    UNION ALL SELECT 'quiz', unnest([bucket, 'total']), 'new', unnest([leads, total]), 1 FROM ${eligibility_breakdown}
)
QUALIFY row_number() OVER (PARTITION BY block, metric, side ORDER BY priority) = 1
