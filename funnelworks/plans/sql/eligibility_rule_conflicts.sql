SELECT segment, date_trunc('week', day)::DATE AS week,
       count(*) AS leads,
       count(*) FILTER (bucket = 'eligible') AS eligible,
       count(*) FILTER (bucket = 'eligible' AND under18) AS eligible_under18,
       count(*) FILTER (bucket = 'eligible' AND contra) AS eligible_contra,
       count(*) FILTER (bucket = 'eligible' AND pregnant) AS eligible_pregnant,
       count(*) FILTER (bucket = 'eligible' AND bmi < 27) AS eligible_bmi_lt27,
       count(*) FILTER (bucket = 'eligible' AND bmi >= 27 AND bmi < 30 AND NOT related_condition) AS eligible_bmi_2729,
       count(*) FILTER (bucket = 'other' AND bmi >= 30) AS refused_without_reason,
       count(*) FILTER (bucket = 'bmi_2729' AND related_condition) AS refused_with_condition
FROM ${judged_leads} JOIN (SELECT DISTINCT token, segment FROM form_responses) USING (token)
GROUP BY ALL
