SELECT way_id, {lon: lon, lat: lat} AS a, {lon: coalesce(next_lon, lon), lat: coalesce(next_lat, lat)} AS b
FROM (${road_segments})
