WITH incoming AS (
    SELECT token, submitted_at, segment, answer_count, qualified
    FROM ${pulled_responses} WHERE token IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY fetched_at DESC, pull_id DESC, item_index DESC) = 1
)
SELECT token, CASE WHEN token IN (SELECT token FROM form_responses) THEN 'replaced' ELSE 'inserted' END AS action,
       * EXCLUDE (token)
FROM incoming
UNION
SELECT token, 'kept', submitted_at, segment, coalesce(len(answers), 0)::INT,
       [CASE WHEN v.type = 'text' THEN v.text END FOR v IN variables IF v.key = 'qualified'][-1]
FROM form_responses ANTI JOIN incoming USING (token)
