SELECT *, CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS reply
FROM api_pulls
