SELECT metric, side, CASE WHEN carried THEN coalesce(metric_value, 0) ELSE n END AS metric_value, carried
FROM (
    SELECT metric, 'new' AS side, n, false AS carried FROM ${trial_cohort} UNPIVOT (n FOR metric IN (
        trials, seen, scheduled, stuck, gone, unsub, unsub_after_dr, st_noshow, st_never, st_cancel
    ))
    UNION ALL
    SELECT metric, 'new', n, reached = 0 FROM ${consult_outcomes} UNPIVOT (n FOR metric IN (
        sub_qual, sub_disq, sub_none, unsub_qual, unsub_disq, unsub_none
    ))
    UNION ALL
    SELECT metric, side, NULL, true
    FROM (VALUES ('no_show_rate'), ('days_to_consult')) m(metric), (VALUES ('new'), ('old')) s(side)
)
LEFT JOIN (FROM ${last_snapshot} WHERE segment = 'all' AND block = 'cohort') USING (metric, side)
