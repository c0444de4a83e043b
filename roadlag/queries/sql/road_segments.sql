SELECT *, lead(point_num) OVER line AS next_point_num, lead(lon) OVER line AS next_lon, lead(lat) OVER line AS next_lat
FROM (${road_points})
WINDOW line AS (PARTITION BY way_id, line_num ORDER BY point_num)
