SELECT shape_id, chunk_num::INT AS chunk_num, len(chunk)::INT AS n_points, array_to_string(chunk, ';') AS coords
FROM (
    SELECT shape_id, chunk_num, points[greatest(90 * chunk_num, 1):90 * chunk_num + 90] AS chunk
    FROM (
        SELECT shape_id, string_split(simple_line, ';') AS points, unnest(range((n_simple + 89) // 90)) AS chunk_num
        FROM (${prepare_shape_lines})
    )
)
