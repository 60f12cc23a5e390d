SELECT list_position(['eligible', 'bmi_lt27', 'bmi_2729', 'contra', 'under18', 'pregnant'], bucket) AS position,
       bucket, leads, completed AS total
FROM ${eligibility_report} UNPIVOT (leads FOR bucket IN (eligible, bmi_lt27, bmi_2729, contra, under18, pregnant))
