SELECT DISTINCT scheduled_trip_id, shape_id FROM trips WHERE shape_id IS NOT NULL
