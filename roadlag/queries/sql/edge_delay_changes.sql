SELECT run_id, shape_id, edge_seq_num, first(way_id ORDER BY datetime) AS way_id, min(datetime) AS entered_at,
    first(deviation ORDER BY datetime) AS start_deviation,
    CASE WHEN count(*) > 1 THEN last(deviation ORDER BY datetime) END AS end_deviation,
    end_deviation - start_deviation AS deviation_change
FROM (SELECT DISTINCT * FROM bus_position_match WHERE way_id IS NOT NULL)
GROUP BY run_id, shape_id, edge_seq_num
