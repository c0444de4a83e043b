WITH RECURSIVE spots AS (
    SELECT *, [way_id, start_point_num, end_point_num] AS spot,
        string_split(line, ';')[1] AS head, string_split(line, ';')[-1] AS tail
    FROM (${way_hotspots})
), touching AS (
    SELECT a.spot, b.spot AS other FROM spots a JOIN spots b ON a.tail = b.head OR a.head = b.tail
), reach(origin, spot) AS (
    SELECT spot, spot FROM spots
    UNION
    SELECT origin, other FROM reach JOIN touching USING (spot)
)
SELECT way_id, start_point_num, end_point_num, corridor[1] AS corridor_way_id, corridor[2]::INT AS corridor_start,
    corridor[3]::INT AS corridor_end, count(*) OVER members AS n_hotspots,
    sum(avg_deviation_change::DECIMAL(18, 2)) OVER members::DOUBLE AS corridor_change
FROM spots JOIN (SELECT spot, min(origin) AS corridor FROM reach GROUP BY spot) USING (spot)
WINDOW members AS (PARTITION BY corridor)
