"""Copy the test tables, injecting nulls and duplicate rows wherever the data model allows them."""

from pathlib import Path

from tests.compare import connect_duckdb

# Per table: the key columns that identify duplicates, whether duplicates are allowed, and the columns to null out.
_DIRTY_DATA_SPECS = {
    "feed_snapshots": ("feed_id, poll_ts", True, ["body"]),
    "roads": ("way_id", True, ["name", "type", "z_order", "the_geom"]),
    "shapes": (
        "shape_id, shape_pt_sequence",
        True,
        ["shape_id", "shape_pt_sequence", "shape_pt_lon", "shape_pt_lat"],
    ),
    "stops": ("stop_id", True, ["stop_id", "stop_lon", "stop_lat"]),
    "trips": ("trip_id", True, ["route_id", "scheduled_trip_id", "shape_id"]),
    "matched_ways": (
        "shape_id, edge_seq_num",
        True,
        ["names", "way_id", "speed", "length"],
    ),
    "bus_position": (
        "run_id, datetime",
        False,
        ["deviation", "lat", "lon", "route_short_name", "trip_end_time"],
    ),
    "bus_position_match": (
        "run_id, datetime, edge_seq_num",
        True,
        ["deviation", "way_id", "shape_id", "length", "speed", "dist_meters"],
    ),
}


def write_dirty_copy(source: Path, target: Path) -> None:
    """Copy the tables, deterministically nulling about 1 in 60 values and duplicating about 1 in 30 rows."""
    with connect_duckdb(source) as connection:
        for (table_name,) in connection.sql("SHOW TABLES").fetchall():
            query = f"SELECT * FROM {table_name}"
            if table_name in _DIRTY_DATA_SPECS:
                key, allows_duplicates, nullable_columns = _DIRTY_DATA_SPECS[table_name]
                if allows_duplicates:
                    query += (
                        f" UNION ALL {query} WHERE md5_number(concat({key})) % 30 = 0"
                    )
                null_exprs = (
                    f"if(md5_number(concat({key}, '{c}')) % 60 = 0, NULL, {c}) AS {c}"
                    for c in nullable_columns
                )
                query = f"SELECT * REPLACE ({', '.join(null_exprs)}) FROM ({query})"
            connection.sql(query).write_parquet(str(target / f"{table_name}.parquet"))
