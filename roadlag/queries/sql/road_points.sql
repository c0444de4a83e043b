SELECT way_id, line_num, (generate_subscripts(line, 1) - 1)::INT AS point_num, unnest(line, recursive := true)
FROM (SELECT way_id, (generate_subscripts(the_geom, 1) - 1)::INT AS line_num, unnest(the_geom) AS line
    FROM (${parts/roads}))
