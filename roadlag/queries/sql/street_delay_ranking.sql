SELECT names, row_number() OVER (ORDER BY avg(deviation_change) DESC, count(*) DESC, names)::INT AS place,
    avg(deviation_change) AS avg_deviation_change, count(*) AS n_changes, count(DISTINCT run_id) AS n_runs
FROM (${parts/all_way_changes}) JOIN (${parts/edges}) USING (shape_id, edge_seq_num)
WHERE deviation_change IS NOT NULL AND names IS NOT NULL
GROUP BY names
HAVING count(*) >= 2
QUALIFY place <= 25
