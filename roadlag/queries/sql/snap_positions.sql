WITH to_snap AS (
    SELECT (run_id, datetime) AS report, run_id, datetime, route_id, deviation, shape_id, lon, lat
    FROM (${parts/day_reports}) JOIN (${pending_runs}) USING (run_id)
)
SELECT * EXCLUDE (report, lon, lat) FROM (${parts/snapped})
