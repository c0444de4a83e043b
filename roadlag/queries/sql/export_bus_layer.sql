SELECT way_id, row_number() OVER (ORDER BY round(distance, 9) NULLS LAST, way_id)::INT AS place,
    name, type, z_order, distance, geometry
FROM (${bus_layer})
LEFT JOIN (
    SELECT way_id, min((${parts/segment_distances}).planar) AS distance
    FROM (SELECT *, -77.036432::DOUBLE AS lon, 38.907279::DOUBLE AS lat FROM (${parts/road_pieces}))
    GROUP BY way_id
) USING (way_id)
QUALIFY place <= 9000
