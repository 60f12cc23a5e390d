WITH audiences(audience, campaign) AS (
    VALUES ('booking', 428), ('no_show', 405), ('reschedule', 409), ('app_install', 415)
),
members AS MATERIALIZED (
    SELECT cutoff, email, user_id, subscription_id
    FROM ${flow_trials},
         generate_series(TIMESTAMP '2026-07-20 06:00', TIMESTAMP '2026-12-21 06:00', INTERVAL 7 DAY) mondays(cutoff)
    WHERE created_at >= '2026-07-20' AND created_at < cutoff AND email <> ''
    QUALIFY row_number() OVER (PARTITION BY cutoff, email ORDER BY created_at DESC, subscription_id DESC) = 1
),
met AS MATERIALIZED (
    SELECT members.*, count(id) AS meetings, count(user_no_show_at) > 0 AS missed,
           bool_or(state = 'scheduled' AND starts_at < cutoff AND user_no_show_at IS NULL) AS attended,
           bool_or(state = 'scheduled' AND starts_at >= cutoff) AS upcoming
    FROM members LEFT JOIN meetings ON lower(user_email) = email AND created_at < cutoff
    GROUP BY ALL
),
placed AS MATERIALIZED (
    SELECT cutoff, email, user_id, CASE
        WHEN attended THEN CASE
            WHEN (SELECT max(qualification_status) FROM health_profiles p
                  WHERE p.user_id = met.user_id AND deleted_at IS NULL) = 'qualified'
                 AND NOT EXISTS (FROM device_tokens d WHERE d.user_id = met.user_id AND created_at < cutoff)
            THEN 'app_install' END
        WHEN upcoming OR NOT (
            SELECT last(active ORDER BY changed_at, change_id) FROM subscription_changes c
            WHERE c.subscription_id = met.subscription_id AND active IS NOT NULL AND changed_at < cutoff
        ) THEN NULL
        WHEN missed THEN 'no_show' WHEN meetings = 0 THEN 'booking' ELSE 'reschedule' END AS audience
    FROM met
),
outcomes AS (
    SELECT audience,
           EXISTS (
               FROM campaign_deliveries d WHERE lower(d.email) = f.email AND campaign_id = campaign
               AND sent_at >= cutoff - INTERVAL 7 DAY AND sent_at < cutoff
           ) AS got_mail,
           CASE WHEN audience = 'app_install' THEN EXISTS (
               FROM device_tokens d WHERE d.user_id = f.user_id
               AND created_at >= cutoff AND created_at < cutoff + INTERVAL 14 DAY
           ) ELSE EXISTS (
               FROM meetings WHERE lower(user_email) = f.email
               AND created_at >= cutoff AND created_at < cutoff + INTERVAL 14 DAY
           ) END AS acted
    FROM (FROM placed QUALIFY cutoff = min(cutoff) OVER (PARTITION BY audience, email)) f
    JOIN audiences USING (audience)
)
SELECT audience, count(*) FILTER (got_mail) AS mailed, count(*) FILTER (NOT got_mail) AS unmailed,
       count(*) FILTER (got_mail AND acted) AS mailed_recovered,
       count(*) FILTER (NOT got_mail AND acted) AS unmailed_recovered,
       mailed_recovered / nullif(mailed, 0) - unmailed_recovered / nullif(unmailed, 0) AS lift
FROM audiences LEFT JOIN outcomes USING (audience)
GROUP BY audience
