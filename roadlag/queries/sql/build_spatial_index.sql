WITH lines AS (
    SELECT 'road' AS layer, way_id::TEXT AS feature_id, unnest(the_geom) AS line FROM (${parts/roads})
    UNION ALL SELECT 'edge', shape_id, the_geom FROM (${parts/edges})
    UNION ALL SELECT 'stop', stop_id, [{lon: stop_lon::DOUBLE, lat: stop_lat::DOUBLE}]
        FROM (SELECT DISTINCT * FROM stops)
    UNION ALL SELECT 'shape', shape_id, [{lon: shape_pt_lon::DOUBLE, lat: shape_pt_lat::DOUBLE}]
        FROM (SELECT DISTINCT * FROM shapes)
    UNION ALL SELECT 'report', run_id::TEXT, [{lon: lon, lat: lat}] FROM (SELECT DISTINCT * FROM bus_position)
), items AS (
    SELECT layer, feature_id, round(line[n].lon * 1e6)::BIGINT AS x1, round(line[n].lat * 1e6)::BIGINT AS y1,
        coalesce(round(line[n + 1].lon * 1e6)::BIGINT, x1) AS x2,
        coalesce(round(line[n + 1].lat * 1e6)::BIGINT, y1) AS y2
    FROM (SELECT *, unnest(range(1, greatest(len(line), 2))) AS n FROM lines)
), boxed AS (
    SELECT *, unnest(generate_series(ceil(least(y1, y2) / 1e4)::INT - 1, floor(greatest(y1, y2) / 1e4)::INT)) AS tile_y
    FROM (
        SELECT *,
            unnest(generate_series(ceil(least(x1, x2) / 1e4)::INT - 1, floor(greatest(x1, x2) / 1e4)::INT)) AS tile_x
        FROM items
    )
), sided AS (
    SELECT *, list_transform([[0, 0], [0, 1], [1, 0], [1, 1]], lambda corner:
        (x2 - x1) * ((tile_y + corner[2]) * 10000 - y1) - (y2 - y1) * ((tile_x + corner[1]) * 10000 - x1)) AS sides
    FROM boxed
)
SELECT layer, feature_id, tile_x, tile_y, count(*) AS n_items
FROM sided
WHERE list_min(sides) <= 0 AND list_max(sides) >= 0
GROUP BY ALL
