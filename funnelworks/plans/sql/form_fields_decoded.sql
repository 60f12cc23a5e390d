SELECT * EXCLUDE (place)
FROM (
    SELECT token, 'answer' AS kind, a.field.ref AS name, a.type AS tag,
           CASE WHEN a.type = 'boolean' THEN a.boolean END AS bool_value,
           CASE WHEN a.type = 'number' THEN a.number END AS number_value,
           CASE WHEN a.type = 'choice' THEN a.choice.label END AS text_value,
           CASE WHEN a.type = 'choices' THEN a.choices.labels END AS labels,
           place
    FROM (SELECT token, unnest(answers) AS a, generate_subscripts(answers, 1) AS place FROM form_responses)
    UNION ALL
    SELECT token, 'variable', v.key, v.type, NULL,
           CASE WHEN v.type = 'number' THEN v.number END, CASE WHEN v.type = 'text' THEN v.text END, NULL, place
    FROM (SELECT token, unnest(variables) AS v, generate_subscripts(variables, 1) AS place FROM form_responses)
)
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY token, kind, name ORDER BY place DESC) = 1
