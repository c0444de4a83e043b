-- From (lon, lat) to the segment (a, b): planar degrees, and metres in the plane scaled at the point.
SELECT {
    planar: sqrt((ox - t * dx) ^ 2 + (oy - t * dy) ^ 2),
    metres: sqrt(((ox - u * dx) * east) ^ 2 + ((oy - u * dy) * north) ^ 2)
}
FROM (
    SELECT lon - a.lon AS ox, lat - a.lat AS oy, b.lon - a.lon AS dx, b.lat - a.lat AS dy,
        1 - 0.00669437999014::DOUBLE * sin(radians(lat)) ^ 2 AS w,
        6378137 * pi() / 180 * cos(radians(lat)) / sqrt(w) AS east,
        6378137 * pi() / 180 * (1 - 0.00669437999014::DOUBLE) / w ^ 1.5 AS north,
        CASE WHEN a = b THEN 0 ELSE least(1, greatest(0, (ox * dx + oy * dy) / (dx * dx + dy * dy))) END AS t,
        CASE WHEN a = b THEN 0 ELSE least(1, greatest(0,
            (ox * dx * east ^ 2 + oy * dy * north ^ 2) / ((dx * east) ^ 2 + (dy * north) ^ 2))) END AS u
)
