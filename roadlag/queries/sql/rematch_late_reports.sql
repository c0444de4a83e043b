WITH late AS (
    SELECT run_id, datetime
    FROM bus_position SEMI JOIN bus_position_match USING (run_id) ANTI JOIN bus_position_match m
        USING (run_id, datetime)
), to_snap AS (
    SELECT (run_id, datetime) AS report, run_id, datetime, route_id, deviation, shape_id, lon, lat
    FROM bus_position JOIN (${parts/trip_choice}) USING (scheduled_trip_id) SEMI JOIN late USING (run_id)
), snapped AS (${parts/snapped})
SELECT * FROM (${parts/filled}) SEMI JOIN late USING (run_id, datetime)
