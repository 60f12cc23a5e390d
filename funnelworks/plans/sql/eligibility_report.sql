SELECT *
FROM (SELECT coalesce(max(opened), 0) AS opened FROM ${form_insights_ingest} WHERE segment = 'all'), (
    SELECT count(*) AS completed,
           count(*) FILTER (bucket = 'eligible') AS eligible, count(*) FILTER (bucket = 'under18') AS under18,
           count(*) FILTER (bucket = 'contra') AS contra, count(*) FILTER (bucket = 'pregnant') AS pregnant,
           count(*) FILTER (bucket = 'bmi_lt27') AS bmi_lt27, count(*) FILTER (bucket = 'bmi_2729') AS bmi_2729,
           count(*) FILTER (bucket = 'other') AS other
    FROM ${lead_classification}
)
