WITH chain AS (
    SELECT shape_id, edge_seq_num, coalesce(length, 0) AS km,
        sum(km) OVER (PARTITION BY shape_id ORDER BY edge_seq_num) - km AS start_km,
        list_transform(the_geom, lambda v: {x: round(v.lon * 1e6), y: round(v.lat * 1e6)}) AS vertices
    FROM (${parts/edges})
), segments AS (
    SELECT *, b.x - a.x AS dx, b.y - a.y AS dy, sqrt(dx * dx + dy * dy) AS size,
        sum(size) OVER (PARTITION BY shape_id, edge_seq_num ORDER BY n) - size AS before,
        sum(size) OVER (PARTITION BY shape_id, edge_seq_num) AS extent
    FROM (
        SELECT * EXCLUDE (vertices), generate_subscripts(vertices, 1) AS n, unnest(vertices) AS a,
            unnest(if(len(vertices) = 1, vertices, vertices[2:])) AS b
        FROM chain
    )
    WHERE b IS NOT NULL
), candidates AS (
    SELECT run_id, datetime, route_id, o.deviation, round(lon * 1e6) AS x, round(lat * 1e6) AS y, segments.*
    FROM (${parts/observed}) o JOIN bus_position USING (run_id, datetime) JOIN segments USING (shape_id, edge_seq_num)
    WHERE lon IS NOT NULL AND lat IS NOT NULL
    UNION ALL BY NAME
    SELECT stop_id, round(stop_lon * 1e6) AS x, round(stop_lat * 1e6) AS y, segments.*
    FROM stops, segments
    WHERE stop_id IS NOT NULL AND abs(x - a.x) < abs(dx) + 300 AND abs(y - a.y) < abs(dy) + 300
), spots AS (
    SELECT *, (y - a.y) * dx - (x - a.x) * dy AS side,
        if(size = 0, 0, least(1, greatest(0, ((x - a.x) * dx + (y - a.y) * dy) / (dx * dx + dy * dy)))) AS t,
        round((x - a.x - t * dx) ^ 2 + (y - a.y - t * dy) ^ 2, 7) AS away,
        round(1e9 * (start_km + if(extent = 0, 0, km * (before + t * size) / extent)))::BIGINT AS place
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY run_id, datetime, stop_id, x, y, shape_id ORDER BY away, edge_seq_num, n) = 1
), served AS (
    SELECT shape_id, stop_id, min(place) AS stop_place
    FROM spots WHERE stop_id IS NOT NULL AND side < 0 AND sqrt(away) <= 219.43839
    GROUP BY ALL
), pairs AS (
    SELECT run_id, route_id, shape_id, datetime, deviation, place, lead(place) OVER along - place AS driven,
        date_sub('second', datetime, lead(datetime) OVER along) AS gap_seconds,
        date_sub('microsecond', datetime, lead(datetime) OVER along)::HUGEINT AS gap_micros,
        lead(deviation) OVER along - deviation AS gain
    FROM spots WHERE run_id IS NOT NULL
    WINDOW along AS (PARTITION BY run_id ORDER BY datetime)
)
SELECT run_id, stop_id, route_id, shape_id, stop_place / 1e9 AS stop_km,
    date_trunc('second', datetime + to_microseconds(((stop_place - place) * gap_micros // driven + 500000)::BIGINT))
        AS arrived_at,
    gap_seconds, deviation + gain * ((stop_place - place) / driven) AS deviation
FROM pairs JOIN served USING (shape_id)
WHERE stop_place - place BETWEEN 1 AND driven
QUALIFY row_number() OVER (PARTITION BY run_id, stop_id ORDER BY datetime) = 1
