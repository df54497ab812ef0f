"""Combine the dashboard panels into one long-format table that a front end can fetch in a single request."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from meterhouse import tables
from meterhouse.dashboard.panels import (
    GRAINS,
    PANELS,
    TIP_POPULATIONS,
    TOP_ZONE_COUNTS,
    ZONE_METRICS,
    display_order,
)
from meterhouse.operators.combining import union_with_label


@dataclass(frozen=True)
class Widgets:
    """Dashboard widget selections. ``borough``, ``metric`` and ``count`` configure the zone ranking."""

    grain: str = "day"
    borough: str | None = None
    metric: str = "revenue"
    count: int = 15
    population: str = "observed"

    def __post_init__(self) -> None:
        allowed_values = {
            "grain": GRAINS,
            "metric": ZONE_METRICS,
            "count": TOP_ZONE_COUNTS,
            "population": TIP_POPULATIONS,
        }
        for name, choices in allowed_values.items():
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"the dashboard does not offer the {name} {getattr(self, name)!r}"
                )


def page_cells(
    read_mart: Callable[[str], DataFrame], widgets: Widgets = Widgets()
) -> DataFrame:
    """Return one row per cell of the eight panels, including null cells.

    Each row has ``panel``, ``row_position``, ``column_name`` and a text or numeric value. ``read_mart`` is called
    once per panel to load its source mart.
    """

    def row_number_by(*sort_columns: Column | str) -> Column:
        return row_number().over(Window.orderBy(*sort_columns))

    ranking_settings = {
        "count": widgets.count,
        "metric": widgets.metric,
        "borough": widgets.borough,
    }
    panel_specs = {
        "dashboard_kpis": (lit(1), {}),
        "trip_volume_by_grain": (row_number_by("bucket"), {"grain": widgets.grain}),
        "pickup_boroughs": (col("sort_position"), {}),
        "top_pickup_zones": (col("zone_rank"), ranking_settings),
        "payment_share": (col("sort_position"), {}),
        "payment_type_behavior": (
            row_number_by(*display_order(tables.PAYMENT_TYPE_BEHAVIOR)),
            {},
        ),
        "tip_rate_heatmap": (col("day_position"), {"population": widgets.population}),
        "tip_sample_heatmap": (col("day_position"), {"population": widgets.population}),
    }
    cells_by_panel = {}
    for name, (position, settings) in panel_specs.items():
        mart_name, build_panel = PANELS[name]
        cells_by_panel[name] = _unpivot_panel(
            build_panel(read_mart(mart_name), **settings), position
        )
    return union_with_label("panel", cells_by_panel)


def _unpivot_panel(panel: DataFrame, position: Column) -> DataFrame:
    cell_exprs = [
        (
            f"'{name}', {name}, double(null)"
            if dtype == "string"
            else f"'{name}', string(null), double({name})"
        )
        for name, dtype in panel.dtypes
    ]
    return panel.withColumn("row_position", position.cast("long")).selectExpr(
        "row_position",
        f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) as (column_name, text_value, number_value)",
    )
