"""Load the code tables and new versions of the zone file into a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from meterhouse import tables
from meterhouse.operators.combining import union_with_label
from meterhouse.operators.staging import stage_payment_types, stage_rate_codes
from meterhouse.quality.report import run_quality_checks
from meterhouse.quality.suites import warehouse_checks
from meterhouse.sources import schemas
from meterhouse.sources.lookups import ZONE_LABELS, scan_csv_lookup
from meterhouse.sources.warehouse import Warehouse, register_view


def load_code_tables(
    warehouse: Warehouse, payment_types_csv: str, rate_codes_csv: str
) -> DataFrame:
    """Overwrite both code tables from their CSV files, run quality checks and register the staging views.

    Returns the loaded rows as ``code_table``, ``code`` and ``label``, regardless of the check results.
    """
    source_dfs = {
        tables.PAYMENT_TYPES: scan_csv_lookup(
            warehouse.spark, payment_types_csv, schemas.PAYMENT_TYPES
        ),
        tables.RATE_CODES: scan_csv_lookup(
            warehouse.spark, rate_codes_csv, schemas.RATE_CODES
        ),
    }
    warehouse.replace_all(source_dfs)
    stored_dfs = {name: warehouse.read(name) for name in source_dfs}
    staged_dfs = {
        tables.STAGED_PAYMENT_TYPES: stage_payment_types(
            stored_dfs[tables.PAYMENT_TYPES]
        ),
        tables.STAGED_RATE_CODES: stage_rate_codes(stored_dfs[tables.RATE_CODES]),
    }
    run_quality_checks(warehouse, staged_dfs, warehouse_checks(*staged_dfs))
    warehouse.commit()
    for name, df in staged_dfs.items():
        register_view(name, df)
    return union_with_label(
        "code_table",
        {
            tables.short_name(name): df.toDF("code", "label")
            for name, df in stored_dfs.items()
        },
    )


def upsert_zones(warehouse: Warehouse, incoming_df: DataFrame) -> DataFrame:
    """Upsert staged zones into the lookup table without committing, and return the result of :func:`merge_zones`."""
    changes_df = merge_zones(warehouse.read(tables.ZONES), incoming_df)
    warehouse.replace(tables.ZONES, changes_df.drop("change_type"))
    return changes_df


def merge_zones(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Merge two staged versions of the zone lookup, preferring the labels in ``incoming_df``.

    The added ``change_type`` is ``inserted``, ``updated``, ``unchanged`` or ``absent``. Zones missing from the new
    version are retained because stored trips may still reference them.
    """

    def nest_labels(zones_df: DataFrame, struct_name: str) -> DataFrame:
        return zones_df.select("location_id", struct(*ZONE_LABELS).alias(struct_name))

    joined_df = nest_labels(existing_df, "old").join(
        nest_labels(incoming_df, "new"), "location_id", "full"
    )
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "absent")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    merged_df = joined_df.select(
        "location_id",
        coalesce("new", "old").alias("labels"),
        change_type.alias("change_type"),
    )
    return merged_df.select("location_id", "labels.*", "change_type")


def with_affected_records(changes_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Add ``affected_records``, the number of raw records that start or end in each inserted or updated zone."""
    trip_zones_df = raw_df.select(
        explode(array("pulocationid", nullif("dolocationid", "pulocationid"))).alias(
            "location_id"
        )
    )
    joined_df = changes_df.join(
        trip_zones_df.groupBy("location_id").count(), "location_id", "left"
    )
    affected_count = when(col("change_type").isin("inserted", "updated"), col("count"))
    return joined_df.withColumn(
        "affected_records", coalesce(affected_count, lit(0))
    ).drop("count")
