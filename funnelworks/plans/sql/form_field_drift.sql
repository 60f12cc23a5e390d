WITH leads AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_matches(submitted_at, '^\d{4}-\d\d-\d\d')
                THEN date_trunc('week', try_cast(submitted_at[:10] AS DATE))::DATE END AS week
    FROM form_responses
),
entries AS (
    FROM (
        SELECT token, week, place, 'answer' AS kind, a.field.ref AS name, a.type AS tag,
               CASE a.type WHEN 'boolean' THEN a.boolean::VARCHAR WHEN 'choice' THEN a.choice.label
                           WHEN 'choices' THEN a.choices.labels::VARCHAR WHEN 'number' THEN a.number::VARCHAR
                           WHEN 'text' THEN a.text WHEN 'email' THEN a.email END AS content
        FROM (SELECT *, unnest(answers) AS a, generate_subscripts(answers, 1) AS place FROM leads)
        UNION ALL
        SELECT token, week, place, 'variable', v.key, v.type,
               CASE v.type WHEN 'number' THEN v.number::VARCHAR WHEN 'text' THEN v.text END
        FROM (SELECT *, unnest(variables) AS v, generate_subscripts(variables, 1) AS place FROM leads)
    )
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY token, kind, name ORDER BY place DESC) = 1
)
SELECT l.week, kind, name, place IS NOT NULL AS present, tag,
       count(*) AS responses, count(*) FILTER (content IS NULL) AS without_value,
       count(*) / sum(count(*)) OVER (PARTITION BY l.week, kind, name) AS share
FROM leads l
JOIN (SELECT kind, name, min(week) AS first_week FROM entries GROUP BY ALL) ON l.week IS NULL OR l.week >= first_week
LEFT JOIN entries USING (token, kind, name)
GROUP BY l.week, kind, name, present, tag
