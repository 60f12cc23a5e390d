WITH picked AS (
    SELECT token,
           CASE WHEN regexp_matches(submitted_at, '^\d{4}-\d\d-\d\d') THEN try_cast(submitted_at[:10] AS DATE) END AS day,
           list_filter(variables, lambda v: v.key = 'qualified')[-1] AS qualified,
           list_filter(variables, lambda v: v.key = 'bmi')[-1] AS bmi_entry,
           list_filter(answers, lambda a: a.field.ref = 'legal_age')[-1] AS age,
           list_filter(answers, lambda a: a.field.ref = 'abs_contraindications')[-1] AS ill,
           list_filter(answers, lambda a: a.field.ref = 'pregnancy_breastfeeding')[-1] AS expecting,
           list_filter(answers, lambda a: a.field.ref = 'related_condition')[-1] AS related,
           list_filter(answers, lambda a: a.field.ref = 'contact_email')[-1] AS contact
    FROM form_responses
)
SELECT token, day,
       CASE WHEN contact.type = 'email' THEN nullif(lower(contact.email), '') END AS address,
       CASE WHEN bmi_entry.type = 'number' AND NOT isnan(bmi_entry.number) THEN bmi_entry.number END AS bmi,
       (age.type = 'boolean' AND NOT age.boolean) IS TRUE AS under18,
       (expecting.type = 'boolean' AND expecting.boolean) IS TRUE AS pregnant,
       CASE WHEN related.type = 'boolean' THEN related.boolean END AS related_condition,
       CASE ill.type
           WHEN 'boolean' THEN ill.boolean
           WHEN 'number' THEN ill.number <> 0
           WHEN 'choice' THEN ill.choice.label <> '' AND NOT regexp_matches(ill.choice.label, 'Ningun[oa]')
           WHEN 'choices'
           THEN len(list_filter(ill.choices.labels, lambda l: l IS NULL OR NOT regexp_matches(l, 'Ningun[oa]'))) > 0
       END IS TRUE AS contra,
       CASE WHEN qualified.type = 'text' AND qualified.text = 'yes' THEN 'eligible'
            WHEN under18 THEN 'under18' WHEN contra THEN 'contra' WHEN pregnant THEN 'pregnant'
            WHEN bmi < 27 THEN 'bmi_lt27' WHEN bmi < 30 THEN 'bmi_2729' ELSE 'other' END AS bucket
FROM picked
WHERE day IS NULL OR day >= '2026-07-20'
