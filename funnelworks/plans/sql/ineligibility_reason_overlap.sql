SELECT under18, contra, pregnant,
       CASE WHEN bmi < 27 THEN 'lt27' WHEN bmi < 30 THEN '27_29' WHEN bmi >= 30 THEN '30_up'
            ELSE 'unknown' END AS bmi_band,
       count(*) AS leads
FROM ${judged_leads} WHERE bucket <> 'eligible' GROUP BY ALL
