SELECT DISTINCT shape_id, route_id FROM trips WHERE shape_id IS NOT NULL AND route_id IS NOT NULL
