SELECT DISTINCT *, 'stored' AS source FROM matched_ways
UNION ALL BY NAME
SELECT * EXCLUDE (line), 'response' AS source FROM (${parts/answer_edges}) ANTI JOIN matched_ways USING (shape_id)
