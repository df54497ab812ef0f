"""Warehouse maintenance: file compaction and detection of superseded folders."""

from __future__ import annotations

from meterhouse.sources.warehouse import DRAFT, Warehouse


def compact(warehouse: Warehouse, table_name: str) -> None:
    """Compact a table, or those of its partitions, written by multiple appends. Does not commit."""
    partitioning = warehouse.partitioning(table_name)
    if partitioning is None:
        if len(warehouse.folders(table_name)) > 1:
            warehouse.replace(table_name, warehouse.read(table_name).hint("rebalance"))
    elif fragmented := [
        part
        for part in warehouse.partitions(table_name)
        if len(warehouse.folders(table_name, [part])) > 1
    ]:
        warehouse.replace_partitions(
            table_name, warehouse.read(table_name, fragmented), partitioning, fragmented
        )


def find_superseded_folders(warehouse: Warehouse, keep_versions: int = 2) -> list[str]:
    """Return folders no longer referenced by the last ``keep_versions`` published versions or the current draft.

    The library never deletes stored data. Pass this list to the process that enforces the storage retention policy.
    """
    if keep_versions < 1:
        raise ValueError("the current version has to be kept")
    spark = warehouse.spark
    location = warehouse.location
    draft = Warehouse(spark, location, DRAFT)
    published = [
        Warehouse(spark, location, version=version)
        for version in range(1, warehouse.version + 1)
    ]
    earlier_drafts = [
        Warehouse(spark, location, DRAFT, version)
        for version in range(1, draft.version)
    ]
    return sorted(
        _get_referenced_folders(*published, *earlier_drafts)
        - _get_referenced_folders(*published[-keep_versions:], draft)
    )


def _get_referenced_folders(*versions: Warehouse) -> set[str]:
    return {
        folder
        for version in versions
        for table_name in version.tables
        for folder in version.folders(table_name)
    }
