"""Read and parse saved map-matching responses in the 'edges' and 'steps' formats."""

from pyspark.sql import DataFrame, SparkSession

from roadlag.functions import prevent_filter_pushdown, exprs, geojson, not_null
from roadlag.functions.geometry import collect_line
from roadlag.functions.text import is_valid_json, format_line, parse_as
from roadlag.operators.skew import spread
from roadlag.schemas import MATCHED_POINT, MATCHED_WAYS, Columns, to_ddl
from roadlag.sources.files import read_files

POLYLINE_PRECISION = 6

_EDGE_FIELDS = {
    name: data_type
    for name, data_type in MATCHED_WAYS.items()
    if name not in ("shape_id", "edge_seq_num", "names", "the_geom")
}
_POINT_FIELDS = {
    name: data_type
    for name, data_type in MATCHED_POINT.items()
    if name not in ("shape_id", "shape_pt_sequence")
}
_STEP_FIELDS = {
    "name": "string",
    "distance": "double",
    "duration": "double",
    "mode": "string",
    "maneuver": "struct<type:string>",
    "geometry": "struct<coordinates:array<array<double>>>",
}
_NUMBER_TYPES = ("int", "bigint", "double")

# An encoded polyline stores each number as 5-bit groups, least significant first, one per character offset
# from '?'. Characters from '_' upwards have the continuation bit set. Seven groups are enough for any coordinate.
_ENCODED_NUMBER_PATTERN = "[_-~]*+[?-^]"
_MAX_VARINT_GROUPS = 7

_COVERS_VERTEX = (
    "edge.begin_shape_index <= edge.end_shape_index AND edge.end_shape_index >= 0"
    " AND greatest(edge.begin_shape_index, 0) < n_vertices"
)


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `edges/<shape_id>.json` and `steps/<shape_id>_<chunk_num>.json` under `folder`, one row per file."""
    return (
        read_files(spark, f"{folder}/{{edges,steps}}/*.json")
        .selectExpr(
            "folder_name AS kind",
            "left(file_name, length(file_name) - 5) AS stem",
            "content",
        )
        .selectExpr(
            "if(kind = 'steps', regexp_replace(stem, '_[0-9]+$', ''), stem) AS shape_id",
            "kind",
            "if(kind = 'steps', coalesce(try_cast(regexp_extract(stem, '_([0-9]+)$') AS int), 0), 0) AS chunk_num",
            "string(content) AS body",
        )
    )


def parse_edge_responses(responses: DataFrame) -> DataFrame:
    """Parse the 'edges' responses into shape_id, problem, edges, polyline, points, n_vertices and n_edges.

    A response that is not JSON with an edge array and a polyline has `problem` set and its content nulled.
    One that only lacks matched points also has `problem` set, but remains usable. n_edges counts the edges
    that cover a vertex of the polyline.
    """
    # from_json coerces a value of any type to a string, so check the raw body to confirm that shape was a string.
    response_struct = rf"""struct(
        is_json,
        {_parse_structs_expr("document.edges", {"names": "array<string>", **_EDGE_FIELDS})} AS edges,
        if(body RLIKE r'"shape"\s*:\s*"', document.shape, NULL) AS polyline,
        {_parse_structs_expr("document.matched_points", _POINT_FIELDS)} AS points)"""
    problem_expr = """CASE
        WHEN NOT is_json THEN 'not JSON'
        WHEN edges IS NULL THEN 'no edges'
        WHEN polyline IS NULL THEN 'no shape'
        WHEN points IS NULL THEN 'no matched points'
    END"""
    is_usable = not_null("edges", "polyline")
    content_exprs = (
        f"if({is_usable}, {name}, NULL) AS {name}"
        for name in ("edges", "polyline", "points")
    )
    return (
        _parse_json_responses(
            responses,
            "edges",
            "edges array<string>, shape string, matched_points array<string>",
        )
        .selectExpr("shape_id", f"inline(array({response_struct}))")
        .selectExpr("shape_id", f"{problem_expr} AS problem", *content_exprs)
        .selectExpr(
            "*", "length(regexp_replace(polyline, '[^?-^]', '')) div 2 AS n_vertices"
        )
        .selectExpr(
            "*",
            f"coalesce(array_size(filter(edges, edge -> {_COVERS_VERTEX})), 0) AS n_edges",
        )
    )


def extract_edges(parsed_responses: DataFrame) -> DataFrame:
    """Return one row per edge that covers a vertex, with its zero-based index in the response and its geometry."""
    start_index = "greatest(edge.begin_shape_index, 0)"
    end_index = "least(edge.end_shape_index, n_vertices - 1)"
    lines = (
        decode_vertices(parsed_responses)
        .groupBy("shape_id")
        .agg(*exprs(f"{collect_line('shape_seq_num')} AS line"))
    )
    return (
        parsed_responses.join(lines, "shape_id")
        .selectExpr(
            "shape_id", "n_vertices", "line", "posexplode(edges) AS (place, edge)"
        )
        .filter(_COVERS_VERTEX)
        .selectExpr(
            "shape_id",
            "bigint(place) AS edge_seq_num",
            "nullif(array_join(edge.names, ' / '), '') AS names",
            *(f"edge.{name}" for name in _EDGE_FIELDS),
            f"slice(line, int({start_index}) + 1, int({end_index} - {start_index}) + 1) AS the_geom",
        )
    )


def extract_matched_points(parsed_responses: DataFrame) -> DataFrame:
    """Return the matched location of each submitted point, numbered from 0."""
    points = parsed_responses.selectExpr(
        "shape_id", "posexplode(points) AS (shape_pt_sequence, point)"
    )
    return points.selectExpr("shape_id", "shape_pt_sequence", "point.*")


def decode_vertices(
    parsed_responses: DataFrame, precision: int = POLYLINE_PRECISION
) -> DataFrame:
    """Decode each response's polyline into shape_id, shape_seq_num (zero-based), lon and lat.

    Vertices are delta-encoded, latitude first. Coordinates are recovered with a running sum of the integer deltas.
    """
    axes = ("lat", "lon")
    pair_pattern = f"'({_ENCODED_NUMBER_PATTERN})({_ENCODED_NUMBER_PATTERN})'"
    encoded = (
        f"regexp_extract_all(polyline, {pair_pattern}, {group}) AS {axis}"
        for group, axis in enumerate(axes, 1)
    )
    cumulative_window = (
        "OVER (PARTITION BY shape_id ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )

    def coordinate_expr(axis: str) -> str:
        signed_delta = f"shiftright({axis}, 1) ^ -({axis} & 1)"
        return f"sum({signed_delta}) {cumulative_window} / 1e{precision} AS {axis}"

    return (
        parsed_responses.selectExpr("shape_id", *encoded)
        .selectExpr("shape_id", "posexplode(arrays_zip(lat, lon)) AS (place, step)")
        .selectExpr(
            "shape_id",
            "place",
            *(f"{_decode_varint_expr(f'step.{axis}')} AS {axis}" for axis in axes),
        )
        .selectExpr(
            "shape_id",
            "bigint(place) AS shape_seq_num",
            coordinate_expr("lon"),
            coordinate_expr("lat"),
        )
    )


def parse_match_steps(responses: DataFrame) -> DataFrame:
    """Return one row per step across all legs of each 'steps' response's first matching, with a GeoJSON feature."""
    legs = "from_json(get(document.matchings, 0), 'legs array<string>').legs"
    steps = f"flatten(array_compact(transform({legs}, leg -> from_json(leg, 'steps array<string>').steps)))"
    key_columns = ["shape_id", "chunk_num", "step_num"]
    coordinates = "step.geometry.coordinates"
    line = f"transform({coordinates}, pair -> struct(get(pair, 0) AS lon, get(pair, 1) AS lat))"
    geometry = geojson.geometry("LineString", f"coalesce({coordinates}, array())")
    return (
        _parse_json_responses(responses, "steps", "matchings array<string>")
        .selectExpr(
            "shape_id",
            "chunk_num",
            f"posexplode({_parse_structs_expr(steps, _STEP_FIELDS)}) AS (step_num, step)",
        )
        .selectExpr(
            *key_columns,
            "step.name",
            "step.distance",
            "step.duration",
            "step.mode",
            "step.maneuver.type AS maneuver_type",
            f"if(size({coordinates}) > 0, {format_line(line)}, NULL) AS line",
            f"{geojson.feature(geometry, key_columns)} AS feature",
        )
    )


def _parse_json_responses(responses: DataFrame, kind: str, schema: str) -> DataFrame:
    """Filter responses by `kind`, flag valid JSON as is_json, and parse those bodies into `document` using `schema`."""
    document_expr = f"if(is_json, from_json(body, '{schema}'), NULL)"
    return (
        spread(responses.filter(f"kind = '{kind}'"), "shape_id")
        .selectExpr(
            "shape_id",
            "chunk_num",
            "body",
            f"{prevent_filter_pushdown(is_valid_json('body'))} AS is_json",
        )
        .selectExpr("*", f"{prevent_filter_pushdown(document_expr)} AS document")
    )


def _parse_structs_expr(array_expr: str, fields: Columns) -> str:
    """Build a SQL expression that parses an array of JSON objects into structs. A bad value nulls only its field."""

    def cast_expr(name: str, data_type: str) -> str:
        if data_type == "double":
            return parse_as(f"raw.{name}", data_type)
        return (
            f"try_cast(try_cast(raw.{name} AS decimal(38,9)) AS {data_type})"
            if data_type in _NUMBER_TYPES
            else f"raw.{name}"
        )

    schema = to_ddl(
        {
            name: "string" if data_type in _NUMBER_TYPES else data_type
            for name, data_type in fields.items()
        }
    )
    typed_fields = ", ".join(
        f"{cast_expr(name, data_type)} AS {name}" for name, data_type in fields.items()
    )
    return f"transform(transform({array_expr}, text -> from_json(text, '{schema}')), raw -> struct({typed_fields}))"


def _decode_varint_expr(encoded_expr: str) -> str:
    padded = f"rpad({encoded_expr}, {_MAX_VARINT_GROUPS}, '?')"
    groups = (
        f"shiftleft(bigint(ascii(substring({padded}, {n + 1}, 1)) - 63) & 31, {5 * n})"
        for n in range(_MAX_VARINT_GROUPS)
    )
    return f"({' + '.join(groups)})"
