-- From (lon, lat) to (next_lon, next_lat): the chord through the ellipsoid, bent to its curvature on that bearing.
SELECT CASE WHEN chord = 0 THEN 0 ELSE 2 * radius * asin(chord / (2 * radius)) END
FROM (
    SELECT 0.00669437999014::DOUBLE AS e2, radians(lat) AS p, radians(next_lat) AS q, radians(next_lon - lon) AS l,
        6378137 / sqrt(1 - e2 * sin(p) ^ 2) AS np,
        6378137 / sqrt(1 - e2 * sin(q) ^ 2) AS nq,
        sqrt((nq * cos(q) * cos(l) - np * cos(p)) ^ 2 + (nq * cos(q) * sin(l)) ^ 2
            + ((1 - e2) * (nq * sin(q) - np * sin(p))) ^ 2) AS chord,
        1 - e2 * sin((p + q) / 2) ^ 2 AS w,
        6378137 / sqrt(w) AS across,
        6378137 * (1 - e2) / w ^ 1.5 AS along,
        (l * across * cos((p + q) / 2)) ^ 2 AS east,
        ((q - p) * along) ^ 2 AS north,
        (east + north) / nullif(east / across + north / along, 0) AS radius
)
