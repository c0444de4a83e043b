SELECT *, row_number() OVER (ORDER BY value, names DESC)::INT AS chart_order
FROM (
    SELECT names, count(*) AS value FROM (${parts/edges}) WHERE names IS NOT NULL
    GROUP BY names ORDER BY value DESC, names LIMIT 25
)
