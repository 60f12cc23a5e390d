SELECT pull_id, fetched_at, (place - 1)::INT AS item_index,
       CASE WHEN json_type(item, '$.token') = 'VARCHAR' THEN item ->> '$.token' END AS token,
       CASE WHEN json_type(item, '$.submitted_at') = 'VARCHAR' THEN item ->> '$.submitted_at' END AS submitted_at,
       CASE WHEN json_type(item, '$.segment') = 'VARCHAR' THEN item ->> '$.segment' END AS segment,
       coalesce(json_array_length(item, '$.answers'), 0)::INT AS answer_count,
       coalesce(json_array_length(item, '$.variables'), 0)::INT AS variable_count,
       [
           CASE WHEN (v ->> '$.type') = 'text' AND json_type(v, '$.text') = 'VARCHAR' THEN v ->> '$.text' END
           FOR v IN json_extract(item, '$.variables[*]') IF (v ->> '$.key') = 'qualified'
       ][-1] AS qualified
FROM (
    SELECT pull_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT *, json_extract(reply, '$.items[*]') AS items FROM ${parsed_pulls} WHERE endpoint = 'form_pages')
)
WHERE json_type(item) = 'OBJECT'
