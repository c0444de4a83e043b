WITH chain AS (
    SELECT shape_id, edge_seq_num, coalesce(length, 0)::DECIMAL(24, 12) AS km,
        sum(km) OVER (PARTITION BY shape_id ORDER BY edge_seq_num) - km AS start_km
    FROM (${parts/edges})
), shares AS (
    SELECT p.*, e.edge_seq_num::INT AS entered,
        coalesce((2 * (e.start_km - a.start_km) - a.km) / nullif(2 * (b.start_km - a.start_km) + b.km - a.km, 0),
            0) AS share
    FROM (SELECT *, lead(o) OVER (PARTITION BY run_id ORDER BY datetime, edge_seq_num) AS later
        FROM (${parts/observed}) o) p
    JOIN chain a ON a.shape_id = p.shape_id AND a.edge_seq_num = p.edge_seq_num
    JOIN chain b ON b.shape_id = p.shape_id AND b.shape_id = later.shape_id AND b.edge_seq_num = later.edge_seq_num
    JOIN chain e ON e.shape_id = p.shape_id AND e.edge_seq_num > a.edge_seq_num AND e.edge_seq_num <= b.edge_seq_num
)
SELECT run_id, datetime, shape_id, entered AS edge_seq_num, share * epoch(later.datetime - datetime) AS seconds_after,
    share * (later.deviation - deviation) AS deviation_gain
FROM shares
