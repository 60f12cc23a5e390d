WITH counts AS (
    SELECT segment, count(id) AS accounts, count(*) FILTER (has_trial) AS trials,
           count(DISTINCT email) FILTER (has_booked) AS booked,
           count(DISTINCT email) FILTER (has_attended) AS meeting_done
    FROM (SELECT segment FROM users UNION SELECT segment FROM published_metrics)
    LEFT JOIN (FROM ${account_stages} WHERE landing_source = 'new_onboarding_flow') USING (segment)
    WHERE segment <> 'all'
    GROUP BY segment
),
judged AS (
    SELECT segment, metric AS stage, fresh, metric_value AS previous,
           CASE WHEN fresh = 0 AND previous >= 1 THEN 'zero'
                WHEN previous > 0 AND fresh < previous / 2 THEN 'drop' END AS reason
    FROM counts UNPIVOT (fresh FOR metric IN (accounts, trials, booked, meeting_done))
    LEFT JOIN (FROM ${last_snapshot} WHERE block = 'funnel' AND side = 'new') USING (segment, metric)
)
SELECT * EXCLUDE (reason), CASE WHEN reason IS NULL THEN fresh ELSE trunc(previous) END AS published, reason
FROM judged
