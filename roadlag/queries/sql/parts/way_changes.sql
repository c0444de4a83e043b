-- The change per run and way range within each period of `scoped`, which holds distinct match rows with ranges.
SELECT period, run_id, way_id, start_point_num, end_point_num, shape_id, edge_seq_num, datetime AS entered_at,
    deviation AS start_deviation,
    lead(deviation) OVER (PARTITION BY period, run_id, way_id ORDER BY datetime, edge_seq_num) AS end_deviation,
    end_deviation - deviation AS deviation_change
FROM (
    SELECT *, row_number() OVER (stretch ORDER BY datetime, edge_seq_num) AS n, count(*) OVER stretch AS total
    FROM scoped
    WHERE way_id IS NOT NULL AND period IS NOT NULL
    WINDOW stretch AS (PARTITION BY period, run_id, way_id, start_point_num, end_point_num)
)
WHERE n IN (1, total)
QUALIFY n = 1
