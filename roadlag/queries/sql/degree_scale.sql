WITH origins AS (
    SELECT shape_id, shape_pt_lon::DOUBLE AS lon, shape_pt_lat::DOUBLE AS lat
    FROM shapes
    WHERE ${parts/is_usable_point}
    QUALIFY row_number() OVER (PARTITION BY shape_id ORDER BY shape_pt_sequence, lon, lat) = 1
)
SELECT shape_id, lon, lat, m2lon, m2lat, 1 / m2lon AS lon2m, 1 / m2lat AS lat2m, sqrt(lon2m ^ 2 + lat2m ^ 2) AS mrad
FROM (SELECT *, (${parts/geodesic_metres}) AS m2lon FROM (SELECT *, lon + 1 AS next_lon, lat AS next_lat FROM origins))
JOIN (SELECT *, (${parts/geodesic_metres}) AS m2lat FROM (SELECT *, lon AS next_lon, lat + 1 AS next_lat FROM origins))
USING (shape_id, lon, lat)
