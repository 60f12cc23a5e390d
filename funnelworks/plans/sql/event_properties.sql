SELECT * EXCLUDE (document),
       CASE WHEN json_type(document, '$.platform') = 'VARCHAR' THEN document ->> '$.platform' END AS platform,
       CASE WHEN json_type(document, '$.channel') = 'VARCHAR' THEN document ->> '$.channel' END AS channel
FROM (SELECT DISTINCT *, CASE WHEN json_valid(props) THEN props END AS document FROM product_events)
