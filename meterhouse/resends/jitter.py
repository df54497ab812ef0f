"""Near-duplicate detection for resent records whose jittered timestamps prevent an exact match on the trip key.

Two records with the same vendor and route are linked if both timestamps differ by at most the tolerance, and groups
are the transitive closure of those links. To avoid pairwise comparisons, each record is mapped to a point (pickup,
dropoff) on a grid whose cell width equals the tolerance. All points in a cell are linked, and links can only extend
to the eight adjacent cells, so the problem reduces to finding linked cells and computing their connected components.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead, struct

from meterhouse.columns import ROUTE_COLUMNS, TIME_COLUMNS, TRIP_KEY
from meterhouse.functions.clock import MICROSECOND, SECOND, ticks
from meterhouse.functions.conditions import holds
from meterhouse.operators.combining import broadcast_if_small, union_all
from meterhouse.operators.components import connected_components
from meterhouse.sources.scratch import materialize

_GRID_KEYS = ("vendor_id", *ROUTE_COLUMNS)
_CELL_KEYS = (*_GRID_KEYS, "cell_x", "cell_y")
_KEY_SUMMARY = (*TRIP_KEY, "record_count", "1L as key_count", "latest_filename")

# Cells per side of a tile. This bounds the size of each window partition in the cell summary.
_TILE_SIZE = 256


def group_near_duplicates(
    records_df: DataFrame, tolerance: timedelta = SECOND
) -> DataFrame:
    """Return one row per group of near-duplicate records, including single-record groups.

    Each row has the trip key of the group's earliest record, ``record_count``, ``key_count`` and ``latest_filename``.
    Records with a null in the trip key are dropped.
    """
    if tolerance < MICROSECOND:
        raise ValueError("the tolerance must be at least one microsecond")
    points_df = _assign_grid_cells(records_df.dropna(subset=TRIP_KEY), tolerance)
    # Most cells contain a single key, available from the cell summary. Only multi-key cells need a second pass.
    cells_df = materialize(_summarise_cells(points_df))
    isolated_df = cells_df.filter("not is_crowded").selectExpr(*_KEY_SUMMARY)
    multi_key_cells_df = broadcast_if_small(
        materialize(cells_df.filter("has_several").select(*_CELL_KEYS))
    )
    keys_df = points_df.groupBy(*TIME_COLUMNS, *_CELL_KEYS).agg(*_record_aggregates())
    candidate_parts = cells_df.filter("is_crowded and not has_several"), keys_df.join(
        multi_key_cells_df, list(_CELL_KEYS), "left_semi"
    )
    candidates_df = _assign_grid_cells(
        materialize(union_all(df.selectExpr(*_KEY_SUMMARY) for df in candidate_parts)),
        tolerance,
    )

    components_df = connected_components(_find_linked_cells(candidates_df)).select(
        "node.*", "root"
    )
    groups_df = (
        candidates_df.join(broadcast_if_small(components_df), list(_CELL_KEYS), "left")
        .groupBy(
            expr("coalesce(root.cell_x, cell_x)"),
            expr("coalesce(root.cell_y, cell_y)"),
            *_GRID_KEYS,
        )
        .agg(
            F.min(struct(*TIME_COLUMNS)).alias("earliest"),
            expr("sum(record_count) as record_count"),
            expr("count(*) as key_count"),
            expr("max(latest_filename) as latest_filename"),
        )
    )
    return isolated_df.union(
        groups_df.select("*", "earliest.*").select(*isolated_df.columns)
    )


def _assign_grid_cells(df: DataFrame, cell_width: timedelta) -> DataFrame:
    """Add each record's cell coordinates and its ``x`` and ``y`` offsets within that cell."""
    grid_columns = {}
    for axis, time_col in zip("xy", TIME_COLUMNS):
        grid_columns |= {
            f"cell_{axis}": ticks(time_col, cell_width),
            axis: ticks(time_col) % (cell_width // MICROSECOND),
        }
    return df.withColumns(grid_columns)


def _record_aggregates() -> tuple[Column, Column]:
    return expr("count(*) as record_count"), expr(
        "max(source_filename) as latest_filename"
    )


def _summarise_cells(points_df: DataFrame) -> DataFrame:
    """Aggregate the earliest timestamps, record count and latest filename for each cell.

    ``has_several`` flags cells with multiple keys. ``is_crowded`` flags those and any cells that may have neighbours.
    """
    # Spark uses a sort-based aggregation here, which is fastest with the most selective column first.
    cells_df = points_df.groupBy("cell_x", "cell_y", *_GRID_KEYS).agg(
        *(F.min(time_col).alias(time_col) for time_col in TIME_COLUMNS),
        *_record_aggregates(),
        expr("min(x) < max(x) or min(y) < max(y) as has_several"),
    )
    tile_window = Window.partitionBy(
        expr(f"cell_x div {_TILE_SIZE}"), expr(f"cell_y div {_TILE_SIZE}"), *_GRID_KEYS
    ).orderBy("cell_x")
    with_neighbours_df = cells_df.withColumns(
        {
            "previous_x": lag("cell_x").over(tile_window),
            "next_x": lead("cell_x").over(tile_window),
        }
    )
    on_tile_border = (
        f"(cell_x + 1) % {_TILE_SIZE} < 2 or (cell_y + 1) % {_TILE_SIZE} < 2"
    )
    is_candidate = holds(
        f"has_several or cell_x - previous_x < 2 or next_x - cell_x < 2 or {on_tile_border}"
    )
    return with_neighbours_df.withColumn("is_crowded", expr(is_candidate)).drop(
        "previous_x", "next_x"
    )


def _find_linked_cells(points_df: DataFrame) -> DataFrame:
    """Return the pairs of adjacent cells linked by at least one pair of points within the tolerance.

    A point in the cell at offset (``dx``, ``dy``) is within the tolerance if neither its ``x * dx`` nor its ``y * dy``
    exceeds the source point's. Points from both cells are swept in ascending ``x * dx`` order, comparing the source
    cell's ``near_y`` with the running minimum of the adjacent cell's ``far_y``. Points with the same ``x * dx`` are
    aggregated first, so the cell width bounds the size of each window partition.
    """
    offsets_df = points_df.selectExpr(
        "*", "stack(4, 0, 1, 1, 0, 1, 1, 1, -1) as (dx, dy)"
    )
    extrema_df = (
        offsets_df.selectExpr("*", "explode(array(0, 1)) as far")
        .withColumns({axis: expr(f"{axis} * d{axis}") for axis in "xy"})
        .withColumns(
            {f"cell_{axis}": expr(f"cell_{axis} - far * d{axis}") for axis in "xy"}
        )
        .groupBy(*_CELL_KEYS, "dx", "dy", "x")
        .agg(
            expr("max(if(far = 0, y, null)) as near_y"),
            expr("min(if(far = 1, y, null)) as far_y"),
        )
    )
    sweep_window = Window.partitionBy(*_CELL_KEYS, "dx", "dy").orderBy("x")
    linked_df = extrema_df.withColumn(
        "lowest_so_far", F.min("far_y").over(sweep_window)
    ).filter("lowest_so_far <= near_y")
    neighbour = struct(
        *_GRID_KEYS, expr("cell_x + dx as cell_x"), expr("cell_y + dy as cell_y")
    )
    return linked_df.select(
        struct(*_CELL_KEYS).alias("cell"), neighbour.alias("neighbour")
    )
