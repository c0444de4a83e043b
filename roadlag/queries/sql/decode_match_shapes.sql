WITH characters AS (
    SELECT shape_id, generate_subscripts(letters, 1) AS place, ascii(unnest(letters)) - 63 AS bits
    FROM (SELECT shape_id, regexp_extract_all(body ->> '$.shape', '.') AS letters FROM (${parts/edge_answers}))
), numbers AS (
    SELECT shape_id, n, list_reduce(list((bits % 32)::BIGINT ORDER BY place DESC), lambda high,
        low: 32 * high + low) AS folded
    FROM (
        SELECT *, count(*) FILTER (bits < 32) OVER (PARTITION BY shape_id ORDER BY place) - (bits < 32)::INT AS n
        FROM characters
    )
    GROUP BY ALL
), totals AS (
    SELECT shape_id, n,
        sum(if(folded % 2 = 1, -(folded + 1) // 2, folded // 2)) OVER (PARTITION BY shape_id, n % 2 ORDER BY n)
            / 1e6 AS degrees
    FROM numbers
)
SELECT shape_id, n // 2 AS shape_seq_num, max(degrees) FILTER (n % 2 = 1) AS lon, max(degrees) FILTER (n % 2 = 0) AS lat
FROM totals
GROUP BY ALL
