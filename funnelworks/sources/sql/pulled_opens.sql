SELECT pull_id, segment, fetched_at,
       CASE WHEN reply IS NOT NULL THEN coalesce(list_sum([
           visits::BIGINT FOR visits IN json_extract(reply, '$.form.platforms[*].unique_visits')
           IF json_type(visits) IN ('BIGINT', 'UBIGINT')
       ]), 0)::BIGINT END AS opened
FROM ${parsed_pulls} WHERE endpoint = 'form_insights'
