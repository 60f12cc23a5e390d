SELECT count(*) AS trials,
       count(*) FILTER (bucket = 'seen') AS seen,
       count(*) FILTER (bucket = 'scheduled') AS scheduled,
       count(*) FILTER (bucket = 'stuck') AS stuck,
       count(*) FILTER (bucket = 'gone') AS gone,
       count(*) FILTER (active IS FALSE) AS unsub,
       count(*) FILTER (active IS FALSE AND bucket = 'seen') AS unsub_after_dr,
       count(*) FILTER (stuck_reason = 'noshow') AS st_noshow,
       count(*) FILTER (stuck_reason = 'never') AS st_never,
       count(*) FILTER (stuck_reason = 'cancel') AS st_cancel
FROM ${trial_cohort_members}
