SELECT day, bucket, count(*) AS leads, count(DISTINCT token) AS tokens FROM ${lead_classification} GROUP BY ALL
