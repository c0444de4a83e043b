WITH scoped AS (
    SELECT DISTINCT *, 'evening' AS period
    FROM (${backfill_way_ranges})
    WHERE datetime BETWEEN '2017-12-13 17:00:00' AND '2017-12-13 19:00:00'
)
SELECT * EXCLUDE (period) FROM (${parts/way_changes})
