WITH days AS (SELECT visitor_id, day, count(*) AS events FROM ${launch_events} GROUP BY ALL),
robots AS (
    SELECT visitor_id FROM days d JOIN days earlier USING (visitor_id)
    WHERE earlier.day BETWEEN d.day - 27 AND d.day
    GROUP BY visitor_id, d.day, d.events HAVING count(*) > 20 OR d.events > 100
),
hits AS (
    SELECT day, visitor_id,
           visitor_id IN (FROM robots) AS is_robot,
           event_name IN ('Lead form page view', 'lead form page view')
               AND landing_source = 'new_onboarding_flow' AS is_form_view,
           event_name = 'Landing view' AND visitor_id IS NOT NULL AS is_site_view
    FROM ${launch_events}
)
SELECT day,
       count(*) FILTER (is_form_view) AS op,
       count(DISTINCT visitor_id) FILTER (is_site_view) AS web,
       count(*) FILTER (is_form_view AND is_robot) AS robot_op,
       count(DISTINCT visitor_id) FILTER (is_site_view AND is_robot) AS robot_web,
       100 * robot_op / nullif(op, 0) AS robot_op_pct
FROM hits WHERE is_form_view OR is_site_view
GROUP BY day
