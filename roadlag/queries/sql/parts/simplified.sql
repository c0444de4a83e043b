-- The rows of `trace` (id, n, lon, lat) that Douglas-Peucker keeps at 219.43839 microdegrees, in exact integers.
WITH RECURSIVE grid AS (
    SELECT id, n, round(lon * 1e6)::HUGEINT AS x, round(lat * 1e6)::HUGEINT AS y FROM trace
), spans(id, low, high) AS (
    SELECT id, min(n), max(n) FROM grid GROUP BY id
    UNION ALL
    SELECT id, unnest([low, n]), unnest([n, high])
    FROM (
        SELECT s.id, low, high, p.n, b.x - a.x AS dx, b.y - a.y AS dy, p.x - a.x AS ox, p.y - a.y AS oy,
            greatest(dx * dx + dy * dy, 1) AS chord,
            CASE
                WHEN ox * dx + oy * dy <= 0 THEN (ox * ox + oy * oy) * chord
                WHEN ox * dx + oy * dy >= chord THEN ((ox - dx) * (ox - dx) + (oy - dy) * (oy - dy)) * chord
                ELSE (ox * dy - oy * dx) * (ox * dy - oy * dx)
            END AS far
        FROM spans s
        JOIN grid a ON a.id = s.id AND a.n = low
        JOIN grid b ON b.id = s.id AND b.n = high
        JOIN grid p ON p.id = s.id AND p.n > low AND p.n < high
        QUALIFY row_number() OVER (PARTITION BY s.id, low ORDER BY far DESC, p.n) = 1
    )
    WHERE far * 10000000000 > chord * 21943839 * 21943839
)
SELECT * FROM trace SEMI JOIN (SELECT id, unnest([low, high]) AS n FROM spans) USING (id, n)
