WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY datetime, edge_seq_num) AS n FROM (${parts/observed})
), spells AS (
    SELECT run_id, min(n) AS low, max(n) AS high, min(datetime) AS started_at, max(datetime) AS ended_at,
        count(*) AS n_reports
    FROM (SELECT *, n - row_number() OVER (PARTITION BY run_id ORDER BY n) AS spell FROM numbered
        WHERE edge_seq_num IS NULL)
    GROUP BY run_id, spell
    HAVING count(*) >= 3
)
SELECT s.run_id, started_at, ended_at, n_reports, a.edge_seq_num AS left_edge, b.edge_seq_num AS rejoined_edge,
    b.deviation - a.deviation AS deviation_change
FROM spells s
LEFT JOIN numbered a ON a.run_id = s.run_id AND a.n = low - 1
LEFT JOIN numbered b ON b.run_id = s.run_id AND b.n = high + 1
