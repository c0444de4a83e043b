WITH fixes AS (
    FROM bus_position WHERE lon IS NOT NULL AND lat IS NOT NULL AND (lon != 0 OR lat != 0)
), runs AS (
    SELECT run_id, scheduled_trip_id,
        (SELECT count(DISTINCT shape_id) FROM trips t WHERE t.scheduled_trip_id = r.scheduled_trip_id) AS n_listed,
        (SELECT count(*) FROM fixes f WHERE f.run_id = r.run_id) AS n_reports
    FROM (SELECT DISTINCT run_id, scheduled_trip_id FROM bus_position) r
), to_snap AS (
    SELECT (run_id, datetime, shape_id) AS report, run_id, n_reports, datetime, shape_id, lon, lat
    FROM fixes JOIN runs USING (run_id), (SELECT DISTINCT shape_id FROM matched_ways)
    WHERE n_listed != 1
), steps AS (
    SELECT *, edge_seq_num - lag(edge_seq_num) OVER (PARTITION BY run_id, shape_id ORDER BY datetime) AS step
    FROM (${parts/snapped}) WHERE edge_seq_num IS NOT NULL
), fits AS (
    SELECT run_id, count(*) OVER (PARTITION BY run_id) AS n_fits, shape_id, count(*) AS n_snapped,
        avg(dist_meters) AS avg_dist_meters
    FROM steps
    GROUP BY run_id, shape_id, n_reports
    HAVING 2 * count(*) > n_reports AND count(*) FILTER (step > 0) > count(*) FILTER (step < 0)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, sum(dist_meters), shape_id) = 1
)
SELECT * REPLACE (coalesce(n_fits, 0) AS n_fits) FROM runs LEFT JOIN fits USING (run_id) WHERE n_listed != 1
