WITH fresh AS (${parts/answer_edges})
SELECT shape_id, edge_seq_num, action, names, way_id, id, speed, length, line
FROM (
    SELECT *, if(shape_id IN (SELECT shape_id FROM matched_ways), 'replaced', 'added') AS action FROM fresh
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM (${parts/edges}) ANTI JOIN fresh USING (shape_id)
)
