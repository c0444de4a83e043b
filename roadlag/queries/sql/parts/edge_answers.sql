SELECT shape_id, body
FROM (SELECT shape_id, CASE WHEN json_valid(body) THEN body::JSON END AS body FROM match_responses WHERE kind = 'edges')
WHERE json_type(body, '$.edges') = 'ARRAY' AND json_type(body, '$.shape') = 'VARCHAR'
