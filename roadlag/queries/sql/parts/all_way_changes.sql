WITH scoped AS (SELECT DISTINCT *, 'all' AS period FROM (${backfill_way_ranges}))
${parts/way_changes}
