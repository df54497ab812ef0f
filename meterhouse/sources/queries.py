"""Queries that read trip files with schema drift and the manually edited zone file from a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterhouse import tables
from meterhouse.operators.staging import stage_trips
from meterhouse.sources import lookups
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.landing import union_with_current_schema
from meterhouse.sources.warehouse import Warehouse, register_view


def union_drifted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Union and stage regular, late and archived records, handling missing, extra, reordered and retyped columns."""
    dataset = Dataset(spark, folder)
    return stage_trips(
        union_with_current_schema(
            dataset.trips(), dataset.late_trips(), dataset.archive_trips()
        )
    )


def parse_zone_csv(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Parse the zone file into typed rows, each with a status.

    Accepted rows are registered as the ``staging_zones`` view, and rejected lines are stored with their original text.
    """
    parsed_df = lookups.parse_zone_lines(Dataset(spark, folder).zone_csv_lines())
    register_view(tables.STAGED_ZONES, lookups.get_accepted_zones(parsed_df))
    Warehouse(spark, location).store(
        tables.REJECTED_ZONE_LINES, lookups.refused_zone_lines(parsed_df)
    )
    return parsed_df.drop("line_text")
