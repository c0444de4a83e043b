"""Jobs that load raw files: schedule bundles, road extracts and saved map-matching responses."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from roadlag.operators import integrity
from roadlag.operators.edges import deduplicate_edges
from roadlag.operators.roads import get_latest_ways, summarise_road_changes, upsert_ways
from roadlag.operators.shapes import find_changed_shapes
from roadlag.operators.skew import lookup, anti_join
from roadlag.plans.indexing import update_table_and_index
from roadlag.schemas import ROADS
from roadlag.session import cached, run_concurrently
from roadlag.sources import schedule, shapefile
from roadlag.sources.responses import (
    extract_edges,
    extract_matched_points,
    decode_vertices,
    parse_edge_responses,
)
from roadlag.storage.paths import materialize
from roadlag.storage.warehouse import BY_BUNDLE, Warehouse, upsert

_MATCHING_STATE_TABLES = "matched_ways matched_shape matched_point map_matched_shapes match_responses loaded_responses".split()


def load_schedule_bundles(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Upsert the given bundles into the thirteen `schedule_<table>` tables and return a per-file validation report.

    The report, including rejection reasons, is saved to `schedule_files`. Large tables are bucketed by
    bundle, and only the affected buckets are rewritten.
    """
    with cached(schedule.split_into_chunks(files)) as chunks:
        validation_report = materialize(
            schedule.validate_files(chunks), "schedule-report"
        )
        buckets = BY_BUNDLE.partitions_of(validation_report)

        def load_table(name: str) -> None:
            rows = schedule.parse_table_rows(chunks, validation_report, name)
            upsert(
                warehouse.table(f"schedule_{name}"),
                rows,
                ["bundle_id"],
                validation_report,
                buckets,
            )

        run_concurrently(
            warehouse.spark,
            *(partial(load_table, name) for name in schedule.SCHEDULE_TABLES),
        )
    upsert(warehouse.table("schedule_files"), validation_report, ["bundle_id"])
    return validation_report


def enforce_schedule_keys(
    warehouse: Warehouse, bundle_id: str | None = None
) -> DataFrame:
    """Enforce key constraints on all loaded bundles, or only on `bundle_id` if given.

    Valid records go to `consistent_<table>` and rejected records to `schedule_quarantine`. Rejections cascade to
    dependent records. Returns record counts by bundle, table and status (those of `integrity.validate_records`,
    plus 'repeat' for duplicates). A rerun replaces the bundles' rows.
    """
    bundle_filter = lit(True) if bundle_id is None else col("bundle_id") == bundle_id
    bundle_files = warehouse.read("schedule_files").filter(bundle_filter)
    buckets = BY_BUNDLE.partitions_of(bundle_files)

    def read_table(name: str) -> DataFrame:
        return warehouse.table(f"schedule_{name}").read(buckets).filter(bundle_filter)

    def validate_table(name: str) -> DataFrame:
        return materialize(
            integrity.validate_records(name, read_table(name), parent_tables), "judged"
        )

    validated, parent_tables = {}, {}
    for dependency_level in (
        ["agency", "calendar", "stops"],
        ["routes"],
        ["trips"],
        ["stop_times"],
    ):
        validated |= zip(
            dependency_level,
            run_concurrently(
                warehouse.spark,
                *(partial(validate_table, name) for name in dependency_level),
            ),
        )
        parent_tables = validated | {
            "calendar": integrity.with_dated_services(
                validated["calendar"], read_table("calendar_dates")
            )
        }

    outputs = {
        f"consistent_{name}": rows.filter("status = 'kept'").drop("n_copies", "status")
        for name, rows in validated.items()
    }
    outputs["schedule_quarantine"] = reduce(
        DataFrame.union,
        (integrity.get_rejected_records(*table) for table in validated.items()),
    )
    writes = (
        partial(
            upsert,
            warehouse.table(name),
            outputs[name],
            ["bundle_id"],
            bundle_files,
            buckets,
        )
        for name in outputs
    )
    run_concurrently(warehouse.spark, *writes)
    return reduce(
        DataFrame.union,
        (integrity.count_by_status(*table) for table in validated.items()),
    )


def activate_schedule_bundle(warehouse: Warehouse, bundle_id: str) -> DataFrame:
    """Activate a loaded bundle's shapes, stops and trips for matching, and return the trips.

    Shape IDs are scoped to a bundle, so a shape whose points change has its edges invalidated and is rematched.
    Raises ValueError without changing anything if any of the three files was not loaded.
    """
    table_names = ("shapes", "stops", "trips")
    bundle_filter = col("bundle_id") == bundle_id
    required_files_filter = f"status = 'loaded' AND file_name IN {tuple(f'{name}.txt' for name in table_names)}"
    if warehouse.read("schedule_files").filter(bundle_filter).filter(
        required_files_filter
    ).count() < len(table_names):
        raise ValueError(
            f"bundle {bundle_id} lacks a loaded file of shapes, stops or trips"
        )
    buckets = BY_BUNDLE.partitions_of(
        warehouse.read("schedule_files").filter(bundle_filter)
    )
    bundle_tables = {
        name: warehouse.table(f"schedule_{name}").read(buckets).filter(bundle_filter)
        for name in table_names
    }
    _invalidate_matching_state(
        warehouse,
        find_changed_shapes(
            warehouse.table("shapes").read_or_empty(), bundle_tables["shapes"]
        ),
    )
    for name, rows in bundle_tables.items():
        warehouse.table(name).replace(rows)
    return warehouse.read("trips")


def read_extract_records(warehouse: Warehouse, extracts: DataFrame) -> DataFrame:
    """Return the records from valid extracts, and log corrupt extracts to the `damaged_extracts` table."""
    with cached(shapefile.split_into_blocks(extracts)) as blocks:
        records = materialize(shapefile.parse_road_records(blocks), "road-records")
        warehouse.table("damaged_extracts").replace(shapefile.damaged_extracts(blocks))
    return records


def load_road_extracts(warehouse: Warehouse, extracts: DataFrame) -> DataFrame:
    """Write road records to `extracted_roads` and return them. Corrupt extracts are logged to `damaged_extracts`."""
    records = read_extract_records(warehouse, extracts)
    warehouse.table("extracted_roads", columns=ROADS).replace(records)
    return records


def merge_road_extracts(warehouse: Warehouse, extracts: DataFrame) -> DataFrame:
    """Upsert the latest record for each way into `roads`.

    Returns the merged roads with their action and n_affected_shapes, the number of matched shapes that use a
    changed way and may need rematching. The changed ways are also saved to `road_changes`.
    """
    existing_roads = warehouse.table("roads").read_or_empty()
    latest_ways = get_latest_ways(read_extract_records(warehouse, extracts))
    edges = warehouse.table("matched_ways").read_or_empty()
    changes = warehouse.table("road_changes").replace(
        summarise_road_changes(latest_ways, existing_roads, edges)
    )
    merged = upsert_stored_ways(warehouse, latest_ways)
    return merged.join(changes, "way_id", "left").fillna(
        {"action": "kept", "n_affected_shapes": 0}
    )


def upsert_stored_ways(warehouse: Warehouse, updated_ways: DataFrame) -> DataFrame:
    """Upsert ways into `roads` and its spatial index, and return the merged roads."""
    roads_table = warehouse.table("roads")
    merged = upsert_ways(roads_table.read_or_empty(), updated_ways)
    return update_table_and_index(
        warehouse, "road", updated_ways, lambda: roads_table.replace(merged)
    )


def load_match_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Append edges to `matched_ways` for shapes that have a response but no edges yet, and return the new edges.

    Their lines and points are written to `matched_shape` and `matched_point`. Every attempted response is
    logged to `loaded_responses` with its n_edges and any problem.
    """
    table = warehouse.table("matched_ways")
    existing_edges = table.read_or_empty()
    with cached(
        parse_edge_responses(
            responses.join(
                existing_edges.select("shape_id").distinct(), "shape_id", "left_anti"
            )
        )
    ) as parsed_responses:
        _log_loaded_responses(warehouse, parsed_responses)
        if not parsed_responses.filter("n_edges > 0").count():
            return existing_edges.limit(0)
        new_edges = _store_parsed_responses(warehouse, parsed_responses)
        return update_table_and_index(
            warehouse, "edge", new_edges, lambda: table.append(new_edges)
        )


def refresh_matched_edges(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Upsert each shape whose response has edges into `matched_ways`, replacing all of its existing edges.

    Returns the merged edges with their action: 'replaced', 'added' or 'kept'.
    """
    table = warehouse.table("matched_ways")
    existing_edges = table.read_or_empty()
    with cached(parse_edge_responses(responses)) as parsed_responses:
        _log_loaded_responses(warehouse, parsed_responses)
        new_edges = materialize(
            _store_parsed_responses(warehouse, parsed_responses), "edges"
        )
    all_edges = anti_join(
        deduplicate_edges(existing_edges), new_edges, ["shape_id"]
    ).unionByName(new_edges)
    merged = update_table_and_index(
        warehouse, "edge", new_edges, lambda: table.replace(all_edges)
    )
    existing_shapes = existing_edges.selectExpr(
        "shape_id", "'replaced' AS action"
    ).distinct()
    actions = (
        new_edges.select("shape_id")
        .distinct()
        .join(existing_shapes, "shape_id", "left")
        .fillna({"action": "added"})
    )
    return lookup(merged, actions, ["shape_id"], "left").fillna({"action": "kept"})


def _invalidate_matching_state(warehouse: Warehouse, shapes: DataFrame) -> None:
    """Delete all matching state for these shapes. Call before updating them, so a failure cannot leave stale state."""
    shapes = materialize(shapes, "redrawn-shapes")
    if shapes.isEmpty():
        return
    for table in map(warehouse.table, _MATCHING_STATE_TABLES):
        if table.exists():
            table.replace(table.read().join(shapes, "shape_id", "left_anti"))


def _log_loaded_responses(warehouse: Warehouse, parsed_responses: DataFrame) -> None:
    upsert(
        warehouse.table("loaded_responses"),
        parsed_responses.select("shape_id", "n_edges", "problem"),
        ["shape_id"],
    )


def _store_parsed_responses(
    warehouse: Warehouse, parsed_responses: DataFrame
) -> DataFrame:
    """Upsert the vertices and points of responses with edges, and return the edges for the caller to publish last."""
    with_edges = parsed_responses.filter("n_edges > 0")
    run_concurrently(
        warehouse.spark,
        lambda: upsert(
            warehouse.table("matched_shape"),
            decode_vertices(with_edges),
            ["shape_id"],
            outdated=with_edges,
        ),
        lambda: upsert(
            warehouse.table("matched_point"),
            extract_matched_points(with_edges),
            ["shape_id"],
            outdated=with_edges,
        ),
    )
    return extract_edges(with_edges)
