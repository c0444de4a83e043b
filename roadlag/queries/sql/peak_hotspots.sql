WITH scoped AS (
    SELECT DISTINCT *, ${parts/peak} AS peak, {service_date: datetime::DATE, peak: peak} AS period
    FROM (${backfill_way_ranges})
    WHERE peak IS NOT NULL
)
SELECT period.service_date AS service_date, period.peak AS peak, way_id, start_point_num, end_point_num,
    round(avg(deviation_change)::DECIMAL(28, 12), 2)::DOUBLE AS avg_deviation_change, count(*) AS n_runs
FROM (${parts/way_changes})
WHERE deviation_change IS NOT NULL AND start_point_num IS NOT NULL AND end_point_num IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2 AND avg(deviation_change) > 0
