SELECT scheduled_trip_id, shape_id, route_id
FROM trips
WHERE shape_id IS NOT NULL AND route_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY scheduled_trip_id ORDER BY shape_id, route_id) = 1
