SELECT shape_id, c.edge_seq_num, round(avg(deviation_change)::DECIMAL(28, 12), 2)::DOUBLE AS avg_deviation_change,
    count(*) AS n_runs, line
FROM (${edge_delay_changes}) c JOIN (${parts/edges}) USING (shape_id, edge_seq_num)
WHERE deviation_change IS NOT NULL
GROUP BY ALL
HAVING count(*) > 10 AND avg(deviation_change) > 0
