WITH arrivals AS (
    SELECT * FROM (${parts/observed})
    QUALIFY row_number() OVER (PARTITION BY run_id, shape_id, edge_seq_num ORDER BY datetime) = 1
)
SELECT a.way_id, count(*) AS n_passages, sum(a.length) / (sum(epoch(b.datetime - a.datetime)) / 3600) AS observed_kmh,
    avg(a.speed) AS nominal_kmh
FROM arrivals a
JOIN arrivals b ON b.run_id = a.run_id AND b.shape_id = a.shape_id AND b.edge_seq_num = a.edge_seq_num + 1
WHERE a.way_id IS NOT NULL AND a.length > 0 AND b.datetime > a.datetime
GROUP BY ALL
