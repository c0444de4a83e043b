SELECT h.*, ${parts/range_line} AS line
FROM (
    SELECT way_id, start_point_num, end_point_num,
        round(avg(deviation_change)::DECIMAL(28, 12), 2)::DOUBLE AS avg_deviation_change, count(*) AS n_runs
    FROM (${way_delay_changes})
    WHERE deviation_change IS NOT NULL AND start_point_num IS NOT NULL AND end_point_num IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 2 AND avg(deviation_change) > 0
) h
JOIN (${parts/roads}) USING (way_id)
