SELECT DISTINCT *,
    array_to_string(
        list_transform(the_geom, lambda l: array_to_string(list_transform(l, ${parts/vertex_text}), ';')), '|'
    ) AS geometry
FROM roads
