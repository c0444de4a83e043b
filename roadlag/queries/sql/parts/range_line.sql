-- The text of the vertices of `the_geom` from start_point_num to end_point_num.
array_to_string(
    list_transform(
        list_select(
            list_filter(the_geom, lambda l: len(l) > greatest(start_point_num, end_point_num))[1],
            generate_series(start_point_num + 1, end_point_num + 1, if(start_point_num <= end_point_num, 1, -1))
        ),
        ${parts/vertex_text}
    ),
    ';'
)
