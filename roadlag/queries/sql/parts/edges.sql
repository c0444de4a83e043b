SELECT DISTINCT *, array_to_string(list_transform(the_geom, ${parts/vertex_text}), ';') AS line FROM matched_ways
