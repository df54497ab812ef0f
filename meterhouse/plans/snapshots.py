"""Small Parquet snapshots of the dashboard marts, for hosts that cannot access the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from meterhouse import tables
from meterhouse.dashboard.page import Widgets, page_cells
from meterhouse.dashboard.panels import PANELS, display_order, format_mart_listing
from meterhouse.functions.amounts import TOTAL_TYPE
from meterhouse.operators.combining import union_with_label
from meterhouse.session import run_concurrently
from meterhouse.sources.files import FileSystemClient, as_glob
from meterhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class SnapshotStore:
    """A folder that stores each mart as plain Parquet at a fixed path, such as ``marts/trips_by_time``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = FileSystemClient(spark, self.folder)

    @property
    def tables(self) -> list[str]:
        return [
            name
            for name in tables.DASHBOARD_MARTS
            if self._files.exists(*self.folders(name))
        ]

    def folders(self, name: str) -> list[str]:
        return [f"{self.folder}/marts/{tables.short_name(name)}"]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*map(as_glob, self.folders(name)))

    def replace_all(self, mart_dfs: Mapping[str, DataFrame]) -> None:
        """Write all marts to a staging folder, then rename each into place. Old snapshots are kept in ``_exports``.

        A mart path is never partially written, but it is briefly missing between the two renames.
        """
        staging_folder = f"{self.folder}/_exports/{uuid4().hex}"
        run_concurrently(
            self.spark,
            lambda name: mart_dfs[name].write.parquet(f"{staging_folder}/{name}"),
            mart_dfs,
        )
        self._files.make_folder(f"{self.folder}/marts")
        for name in mart_dfs:
            (path,) = self.folders(name)
            if self._files.exists(path):
                self._files.move(path, f"{staging_folder}/{name}.replaced")
            self._files.move(f"{staging_folder}/{name}", path)


def export_marts(warehouse: Warehouse, snapshot_folder: str) -> DataFrame:
    """Export the four marts to ``snapshot_folder``, creating it if needed and replacing existing snapshots.

    Returns ``mart_name``, ``row_count``, ``trip_count`` and ``location`` for each mart, read back from its snapshot.
    """
    snapshot_store = SnapshotStore(warehouse.spark, snapshot_folder)
    # Rebalancing writes a typical mart as a single file and splits a larger one as needed.
    snapshot_store.replace_all(
        {
            name: warehouse.read(name).hint("rebalance")
            for name in tables.DASHBOARD_MARTS
        }
    )
    for name in tables.DASHBOARD_MARTS:
        log.info("exported %s to %s", name, *snapshot_store.folders(name))
    # Collect these four rows eagerly, since the next export moves the underlying files.
    return warehouse.spark.createDataFrame(
        mart_sizes(snapshot_store).drop("total_revenue_usd").toArrow()
    )


def mart_sizes(store: Warehouse | SnapshotStore) -> DataFrame:
    """Return ``mart_name``, ``row_count``, ``trip_count``, ``total_revenue_usd`` (or null) and ``location`` per mart."""
    sizes = {}
    for name in tables.DASHBOARD_MARTS:
        mart_df = store.read(name)
        revenue_expr = (
            "sum(total_revenue_usd)"
            if "total_revenue_usd" in mart_df.columns
            else "null"
        )
        sizes[tables.short_name(name)] = mart_df.agg(
            expr("count(*) as row_count"),
            expr("coalesce(sum(trip_count), 0) as trip_count"),
            expr(f"cast({revenue_expr} as {TOTAL_TYPE}) as total_revenue_usd"),
            lit(",".join(store.folders(name))).alias("location"),
        )
    return union_with_label("mart_name", sizes)


@dataclass(frozen=True)
class MartReader:
    """Read-only access to the marts. ``source`` is ``warehouse`` or ``snapshot``."""

    source: str
    store: Warehouse | SnapshotStore

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        warehouse_location: str,
        snapshot_folder: str | None = None,
    ) -> MartReader:
        """Open the warehouse if all marts are published there, otherwise fall back to the snapshots."""
        candidates = (
            ("warehouse", Warehouse, warehouse_location),
            ("snapshot", SnapshotStore, snapshot_folder),
        )
        for source, store_cls, location in candidates:
            if location and set(tables.DASHBOARD_MARTS) <= set(
                (store := store_cls(spark, location)).tables
            ):
                return cls(source, store)
        raise LookupError(
            f"there are no marts in {warehouse_location} or {snapshot_folder}"
        )

    def read_mart(self, name: str) -> DataFrame:
        """Read a mart in dashboard display order."""
        return self.store.read(name).orderBy(*display_order(name))

    def panel(self, name: str, **settings: object) -> DataFrame:
        """Build one of ``PANELS`` from its source mart, using the given widget ``settings``."""
        mart_name, build_panel = PANELS[name]
        return build_panel(self.store.read(mart_name), **settings)

    def page(self, widgets: Widgets = Widgets()) -> DataFrame:
        """Return the cells of all panels for the given ``widgets`` settings."""
        return page_cells(self.store.read, widgets)

    def listings(self) -> DataFrame:
        """Return the position, label and trip count of each row in every mart."""
        listing_dfs = {
            tables.short_name(name): format_mart_listing(name, self.store.read(name))
            for name in tables.DASHBOARD_MARTS
        }
        return union_with_label("mart_name", listing_dfs)
