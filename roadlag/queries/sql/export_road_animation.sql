WITH fixes AS (
    SELECT o.*, lon, lat, way_id IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AS is_usable
    FROM (${parts/observed}) o LEFT JOIN bus_position USING (run_id, datetime)
), pairs AS (
    SELECT a, lead(a) OVER (PARTITION BY run_id ORDER BY datetime, edge_seq_num) AS b FROM fixes a
), clock AS (
    SELECT unnest(generate_series(TIMESTAMP '2017-12-13 15:30', '2017-12-13 19:30', INTERVAL 5 SECONDS)) AS frame_ts
), frames AS (
    SELECT run_id, frame_ts, way_id, route_id, lon, lat, deviation
    FROM fixes JOIN clock ON frame_ts = datetime
    WHERE is_usable
    UNION ALL
    SELECT a.run_id, frame_ts, if(t <= 0.5, a.way_id, b.way_id), a.route_id, a.lon + (b.lon - a.lon) * t,
        a.lat + (b.lat - a.lat) * t, a.deviation + (b.deviation - a.deviation) * t
    FROM (
        SELECT *, epoch(frame_ts - a.datetime) / epoch(b.datetime - a.datetime) AS t
        FROM pairs JOIN clock ON frame_ts > a.datetime AND frame_ts < b.datetime
        WHERE a.is_usable AND b.is_usable
    )
)
SELECT run_id, frame_ts, way_id, name, route_id, lon, lat, deviation,
    count(*) OVER (PARTITION BY way_id, frame_ts) AS n_buses
FROM frames LEFT JOIN (SELECT DISTINCT way_id, name FROM roads) USING (way_id)
