"""Jobs that maintain the persistent spatial index: one `<layer>_index` table per layer in `operators.tiles`."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from roadlag.functions.geodesy import MAX_METRES_PER_DEGREE
from roadlag.functions.geometry import NOMINAL_DEGREES_PER_METRE
from roadlag.operators import snapping, tiles
from roadlag.operators.roads import SEARCH_RADIUS
from roadlag.operators.skew import semi_join
from roadlag.session import run_concurrently
from roadlag.storage.layout import Layout
from roadlag.storage.paths import materialize
from roadlag.storage.table import Table
from roadlag.storage.warehouse import Warehouse, upsert

_INDEX_LAYOUT = Layout(
    partition="sheet",
    expression=tiles.sheet_name_expr(),
    order=tiles.TILE,
    files_by=["tile_x >> 2"],
)


def build_spatial_index(warehouse: Warehouse) -> DataFrame:
    """Index the roads, edges, stops, shape points and reports, and return item counts per feature and tile.

    A layer is not rebuilt if its source table is unchanged since it was last indexed.
    """

    def count_layer_items(layer: str) -> DataFrame:
        feature_id = col(tiles.LAYERS[layer].feature).cast("string").alias("feature_id")
        item_counts = (
            get_or_build_index(warehouse, layer)
            .groupBy(feature_id, *tiles.TILE)
            .agg(expr("count(*) AS n_items"))
        )
        return item_counts.selectExpr(f"'{layer}' AS layer", "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            warehouse.spark,
            *(partial(count_layer_items, name) for name in tiles.LAYERS),
        ),
    )


def get_or_build_index(warehouse: Warehouse, layer: str) -> DataFrame:
    """Return a layer's index, building it first if it is missing or its source table has changed."""
    index_table, (source, *_, build_items) = (
        _get_index_table(warehouse, layer),
        tiles.LAYERS[layer],
    )
    if not index_table.holds(source_state := warehouse.state_of(source)):
        index_table.replace(
            build_items(warehouse.view(source).read_or_empty()), source_state
        )
    return index_table.scan()


def update_table_and_index(
    warehouse: Warehouse,
    layer: str,
    changed_rows: DataFrame,
    update_table: Callable[[], DataFrame],
) -> DataFrame:
    """Call `update_table`, incrementally update the layer's index if it was current, and return the call's result.

    `changed_rows` must contain all rows of the replaced or added ways, shapes or stops, or all added reports. Only
    the affected sheet partitions are rewritten. A failure between the two writes leaves the index stale, and it is
    rebuilt on demand.
    """
    index_table, (source, _, keys, build_items) = (
        _get_index_table(warehouse, layer),
        tiles.LAYERS[layer],
    )
    was_current = index_table.holds(warehouse.state_of(source))
    result = update_table()
    if was_current:
        new_items = materialize(build_items(changed_rows).drop("sheet"), "items")
        # Reports never move, but an updated feature's previous geometry could be in any partition.
        affected_items = (
            new_items
            if layer == "report"
            else new_items.unionByName(
                semi_join(index_table.read(), changed_rows, keys)
            )
        )
        upsert(
            index_table,
            new_items,
            keys,
            changed_rows,
            index_table.layout.partitions_of(affected_items),
            warehouse.state_of(source),
        )
    return result


def look_up_box(warehouse: Warehouse, layer: str, box: Sequence[float]) -> DataFrame:
    """Return the items in the stored index that intersect a bounding box (west, south, east, north)."""
    return tiles.find_items_in_bbox(_read_index(warehouse, layer), *box)


def look_up_radius(
    warehouse: Warehouse, layer: str, centre: Sequence[float], metres: float
) -> DataFrame:
    """Return the items in the stored index within `metres` nominal metres of `centre` (lon, lat)."""
    return tiles.find_items_in_radius(
        _read_index(warehouse, layer), *centre, metres * NOMINAL_DEGREES_PER_METRE
    )


def snap_from_index(
    warehouse: Warehouse, reports: DataFrame, radius: float = SEARCH_RADIUS
) -> DataFrame:
    """Run `snap_to_edges`, using the spatial index to load only the edges near the reports."""
    query_legs = tiles.points_to_legs(reports.filter("abs(lat) <= 90"))
    nearby_items = tiles.find_items_near_legs(
        get_or_build_index(warehouse, "edge"),
        query_legs,
        radius * MAX_METRES_PER_DEGREE,
    )
    return snapping.snap_to_edges(
        reports,
        snapping.index_edges(tiles.items_to_lines(nearby_items.distinct()), radius),
    )


def _read_index(warehouse: Warehouse, layer: str) -> DataFrame:
    index_table = _get_index_table(warehouse, layer)
    return (
        index_table.scan()
        if index_table.exists()
        else get_or_build_index(warehouse, layer)
    )


def _get_index_table(warehouse: Warehouse, layer: str) -> Table:
    return warehouse.table(f"{layer}_index", _INDEX_LAYOUT)
