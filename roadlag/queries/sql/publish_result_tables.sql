SELECT table_name, service_date, count(*) AS n_rows, count(figure) AS n_values,
    coalesce(sum(abs(figure::DOUBLE)), 0) AS abs_total
FROM (
    SELECT 'matched_ways', NULL::DATE, length FROM (${parts/edges})
    UNION ALL SELECT 'road_points', NULL, lat FROM (${road_points})
    UNION ALL SELECT 'bus_position_match', datetime::DATE, deviation FROM (${backfill_way_ranges})
    UNION ALL SELECT 'way_deviation_change', entered_at::DATE, deviation_change FROM (${way_delay_changes})
    UNION ALL SELECT 'edge_deviation_change', entered_at::DATE, deviation_change FROM (${edge_delay_changes})
    UNION ALL SELECT 'way_deviation', trip_date, deviation_change FROM (${trip_way_delay})
    UNION ALL SELECT 'peak_hotspots', service_date, avg_deviation_change FROM (${peak_hotspots})
) AS published (table_name, service_date, figure)
GROUP BY ALL
