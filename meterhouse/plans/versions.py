"""Read-only reports on published warehouse versions and the differences between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import NumericType

from meterhouse import tables
from meterhouse.columns import TRIP_KEY
from meterhouse.dashboard.panels import row_label
from meterhouse.functions.amounts import TOTAL_TYPE, total
from meterhouse.functions.clock import day_of
from meterhouse.functions.conditions import any_of
from meterhouse.operators.combining import union_with_label
from meterhouse.operators.enrichment import join_dropoff_zone, join_pickup_zone
from meterhouse.sources.lookups import ZONE_LABELS
from meterhouse.sources.warehouse import Warehouse

MART_KEYS = {
    tables.TRIPS_BY_TIME: ("pickup_date", "pickup_hour"),
    tables.REVENUE_BY_PICKUP_ZONE: ("pickup_location_id",),
    tables.PAYMENT_TYPE_BEHAVIOR: ("payment_type",),
    tables.TIP_RATE_BY_TIME: ("day_of_week_num", "hour_of_day"),
}

_MEAN_TYPE = "decimal(10,2)"
_METRIC_TYPES = {
    "trip_count": "bigint",
    "total_revenue_usd": TOTAL_TYPE,
    "avg_fare_usd": _MEAN_TYPE,
    "avg_tip_pct": _MEAN_TYPE,
}


def key_figures(version: Warehouse) -> DataFrame:
    """Return trips, revenue, average fare and tip rate per fact table date and mart row. Missing metrics are null."""
    labelled_dfs = {
        tables.TRIP_FACT: _aggregate_by_day(version).withColumn(
            "row_label", col("date_day").cast("string")
        )
    }
    labelled_dfs |= {
        mart: version.read(mart).select("*", row_label(mart))
        for mart in tables.DASHBOARD_MARTS
    }

    def select_metrics(df: DataFrame) -> DataFrame:
        aligned_df = df.withColumns(
            {name: lit(None) for name in _METRIC_TYPES if name not in df.columns}
        )
        return aligned_df.select(
            "row_label",
            *(col(name).cast(data_type) for name, data_type in _METRIC_TYPES.items()),
        )

    return union_with_label(
        "relation_name",
        {
            tables.short_name(name): select_metrics(df)
            for name, df in labelled_dfs.items()
        },
    )


def compare_marts(old: Warehouse, new: Warehouse) -> DataFrame:
    """Return one row per cell of the four marts that differs between two versions, without reading trip data.

    ``change_type`` is ``update`` for a changed value, or ``insert`` or ``delete`` for every cell of a row found in only
    one version. Values are strings, and ``value_change`` is the numeric difference. The comparison is null-safe.
    """
    cells_df = _unpivot_marts(old, "old").unionByName(
        _unpivot_marts(new, "new"), allowMissingColumns=True
    )
    cell_key = ("mart_name", "row_label", "column_name")
    paired_df = cells_df.groupBy(*cell_key).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    return paired_df.filter("old is distinct from new").selectExpr(
        *cell_key,
        "case when old is null then 'insert' when new is null then 'delete' else 'update' end as change_type",
        "old.text as old_value",
        "new.text as new_value",
        f"cast(new.number - old.number as {TOTAL_TYPE}) as value_change",
    )


def extension_report(old: Warehouse, new: Warehouse) -> DataFrame:
    """For each calendar date in ``new``, report records added since ``old`` and both versions' trips and revenue."""
    added_counts_df = (
        new.read(tables.CLEANSED, since=old)
        .groupBy(day_of("pickup_datetime").alias("date_day"))
        .count()
    )
    daily_df = (
        new.read(tables.DIM_DATE)
        .join(
            added_counts_df.toDF("date_day", "readmitted_records"), "date_day", "left"
        )
        .join(
            _aggregate_by_day(old).toDF(
                "date_day", "trips_before", "revenue_before_usd"
            ),
            "date_day",
            "left",
        )
        .join(
            _aggregate_by_day(new).toDF("date_day", "trips_after", "revenue_after_usd"),
            "date_day",
            "left",
        )
    )
    metric_columns = (
        "readmitted_records",
        "trips_before",
        "trips_after",
        "revenue_before_usd",
        "revenue_after_usd",
    )
    return daily_df.select("date_day", *metric_columns).fillna(0)


def relabelled_trips(old: Warehouse, new: Warehouse) -> DataFrame:
    """Return the key, zone labels and airport flag of each trip in ``new``, flagging label changes since ``old``.

    Previous labels are looked up in the old zone dimension to avoid joining the two fact tables.
    """
    old_zones_df = old.read(tables.DIM_ZONE).selectExpr(
        "location_id", *(f"{name} as {name}_was" for name in ZONE_LABELS)
    )
    trips_df = join_dropoff_zone(
        join_pickup_zone(new.read(tables.TRIP_FACT), old_zones_df), old_zones_df
    )
    label_columns = [
        f"{prefix}_{name}" for prefix in ("pickup", "dropoff") for name in ZONE_LABELS
    ]
    labels_changed = any_of(
        *(f"{name} is distinct from {name}_was" for name in label_columns)
    )
    return trips_df.selectExpr(
        *TRIP_KEY,
        *label_columns,
        "is_airport_trip",
        f"{labels_changed} as was_relabelled",
    )


def _aggregate_by_day(version: Warehouse) -> DataFrame:
    by_day = version.read(tables.TRIP_FACT).groupBy(
        day_of("pickup_datetime").alias("date_day")
    )
    return by_day.agg(
        count("*").alias("trip_count"),
        total("total_amount_usd").alias("total_revenue_usd"),
    )


def _unpivot_marts(version: Warehouse, value_column: str) -> DataFrame:
    """Unpivot the marts' non-key columns into ``value_column``, a struct of ``text`` and (if numeric) ``number``."""
    unpivoted_dfs = {}
    for mart, key_columns in MART_KEYS.items():
        mart_df, cell_exprs = version.read(mart), []
        for field in mart_df.drop(*key_columns).schema:
            numeric_expr = f"cast({field.name if isinstance(field.dataType, NumericType) else 'null'} as decimal(21,2))"
            cell_exprs.append(
                f"'{field.name}', struct(string({field.name}) as text, {numeric_expr} as number)"
            )
        stack_expr = expr(
            f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) as (column_name, {value_column})"
        )
        unpivoted_dfs[tables.short_name(mart)] = mart_df.select(
            row_label(mart), stack_expr
        )
    return union_with_label("mart_name", unpivoted_dfs)
