lon BETWEEN least(a.lon, b.lon) - 0.01 AND greatest(a.lon, b.lon) + 0.01
AND lat BETWEEN least(a.lat, b.lat) - 0.001 AND greatest(a.lat, b.lat) + 0.001
