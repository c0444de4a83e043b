WITH extended_edges AS (${parts/extended_edges}), extended_matches AS (
    WITH matched_ways AS (SELECT * FROM extended_edges)
    SELECT run_id, datetime, shape_id, edge_seq_num, way_id, deviation FROM bus_position_match
    UNION ALL
    SELECT run_id, datetime, shape_id, edge_seq_num, way_id, deviation FROM (${match_positions})
)
SELECT * FROM (
    WITH matched_ways AS (SELECT * FROM extended_edges), bus_position_match AS (SELECT * FROM extended_matches)
    ${way_hotspots}
)
