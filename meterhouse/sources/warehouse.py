"""A folder of Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes before it writes, which exposes partial tables to readers and loses data if a job
fails. Here every write goes to a new folder, and a small versioned manifest lists the current folders::

    <location>/_published/00000003.json
    <location>/marts/trip_fact/write=<id>/period=2026-01-01/part-....parquet

Files are immutable and never deleted, so a reader sees a consistent snapshot however long it runs.
"""

from __future__ import annotations

import copy
import json
import re
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from datetime import date
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterhouse.columns import TIME_COLUMNS
from meterhouse.functions.clock import day_of, month_of
from meterhouse.session import run_concurrently
from meterhouse.sources.files import FileSystemClient, as_glob
from meterhouse.sources.scratch import create_scratch_folder
from meterhouse.sources.sizing import SPLIT_BYTES, tune_partition_sizes

PUBLISHED, DRAFT = "published", "draft"

# Spark never reads Parquet's size statistics, and dictionary encoding is wasted on high-cardinality columns.
# Parquet v2 delta-encodes those columns, which is compact when trips are sorted by time.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": SPLIT_BYTES // 2,
    "parquet.size.statistics.enabled": False,
    **{
        f"parquet.enable.dictionary#{name}": False
        for name in ("trip_surrogate_id", *TIME_COLUMNS)
    },
}


@dataclass(frozen=True)
class Partitioning:
    """Partitions a table by the ``day`` or ``month`` of a time column. The partition value is its first day."""

    column: str
    grain: str = "day"

    def __post_init__(self) -> None:
        if self.grain not in ("day", "month"):
            raise ValueError(
                f"tables are partitioned by day or month, not by {self.grain!r}"
            )

    def value(self) -> Column:
        """Return the expression for each row's partition value."""
        return day_of(self.column) if self.grain == "day" else month_of(self.column)

    def holding(self, day: date) -> date:
        """Return the partition that contains ``day``."""
        return day if self.grain == "day" else day.replace(day=1)

    def touched_by(self, df: DataFrame) -> list[date]:
        """Collect the distinct partition values of ``df``. The result is small: at most one per calendar day."""
        return [row[0] for row in df.select(self.value()).distinct().collect()]


BY_PICKUP_DAY = Partitioning("pickup_datetime", "day")
BY_PICKUP_MONTH = Partitioning("pickup_datetime", "month")


class ConcurrentUpdateError(RuntimeError):
    """Another job committed after this one had opened the warehouse."""


class Warehouse:
    """A snapshot of the tables at ``location`` as of one commit, plus this instance's uncommitted writes.

    Tables are named ``layer.table``.

    :param location: the root folder. If omitted, an empty temporary warehouse is used until the application ends.
    :param branch: readers use the published branch. The draft holds a build that is unfinished or failed its checks.
    :param version: the commit to read, by default the latest.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        branch: str = PUBLISHED,
        version: int | None = None,
    ) -> None:
        self.spark = spark
        self.location = (
            create_scratch_folder(spark, "warehouse")
            if location is None
            else location.rstrip("/")
        )
        self._files = FileSystemClient(spark, self.location)
        self._log = f"{self.location}/_{branch}"
        self._lock = Lock()
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(self._files.read_text(self._manifest(self.version)))
            if self.version
            else {}
        )
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    def partitioning(self, name: str) -> Partitioning | None:
        partition_spec = self._entry(name)["partitioning"]
        return Partitioning(**partition_spec) if partition_spec else None

    def folders(
        self,
        name: str,
        partitions: Collection[date] | None = None,
        since: Warehouse | None = None,
    ) -> list[str]:
        """List a table's data folders, optionally only those in ``partitions`` or written ``since`` a snapshot."""
        folders = self._entry(name)["folders"]
        if partitions is not None:
            folders = _filter_partition_folders(folders, partitions)
        previous_folders = set(since._stored_folders(name)) if since else set()
        return [
            f"{self._root(name)}/{folder}"
            for folder in folders
            if folder not in previous_folders
        ]

    def partitions(self, name: str, since: Warehouse | None = None) -> list[date]:
        """List a table's non-empty partitions, optionally only those written to ``since`` an earlier snapshot."""
        return sorted(
            {
                _parse_partition_date(folder)
                for folder in self.folders(name, since=since)
            }
            - {None}
        )

    def read(
        self,
        name: str,
        partitions: Collection[date] | None = None,
        since: Warehouse | None = None,
    ) -> DataFrame:
        """Read the selected :meth:`folders` of a table. Other folders are pruned without listing their files."""
        schema = StructType.fromJson(self._entry(name)["schema"])
        folders = map(as_glob, self.folders(name, partitions, since))
        return tune_partition_sizes(self.spark.read.schema(schema).parquet(*folders))

    def frozen(self) -> Warehouse:
        """Return a snapshot of the current state that later writes through this instance do not affect."""
        snapshot = copy.copy(self)
        snapshot._tables, snapshot.notes = dict(self._tables), copy.deepcopy(self.notes)
        return snapshot

    def replace(
        self, name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> None:
        """Overwrite a table with ``df``."""
        self._tables[name] = self._write(name, df, partitioning)

    def replace_all(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """:meth:`replace` several tables concurrently."""
        run_concurrently(
            self.spark,
            lambda name: self.replace(name, dfs_by_table[name]),
            dfs_by_table,
        )

    def append(
        self, name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> None:
        """Append ``df`` to a table, creating it if needed. Existing files are not rewritten."""
        self.replace_partitions(name, df, partitioning, ())

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partitioning: Partitioning | None,
        partitions: Collection[date],
        already_grouped: bool = False,
    ) -> None:
        """Truncate ``partitions``, even those that get no new rows, and append ``df``. Other data is retained.

        Set ``already_grouped`` to skip the shuffle when ``df`` is read from files with the same partitioning.
        """
        if name in self._tables:
            stored_schema = StructType.fromJson(
                self._tables[name]["schema"]
            ).simpleString()
            if stored_schema != df.schema.simpleString():
                raise ValueError(
                    f"{name} holds {stored_schema}, not {df.schema.simpleString()}"
                )
            if partitioning != self.partitioning(name):
                raise ValueError(
                    f"{name} is partitioned by {self.partitioning(name)}, not by {partitioning}"
                )
        new_entry = self._write(name, df, partitioning, already_grouped)
        with self._lock:
            replaced_folders = set(
                _filter_partition_folders(self._stored_folders(name), partitions)
            )
            retained_folders = [
                folder
                for folder in self._stored_folders(name)
                if folder not in replaced_folders
            ]
            self._tables[name] = new_entry | {
                "folders": retained_folders + new_entry["folders"]
            }

    def adopt(self, other: Warehouse) -> None:
        """Merge in the tables and notes of another branch at the same location, without copying data files."""
        self._tables |= other._tables
        self.notes |= other.notes

    def drop(self, *names: str) -> None:
        """Drop tables if they exist. Their files are retained because earlier versions reference them."""
        for name in names:
            self._tables.pop(name, None)

    def commit(self) -> None:
        """Atomically make all pending writes and the notes visible to readers."""
        manifest = json.dumps({"notes": self.notes, "tables": self._tables})
        try:
            self._files.create_text(self._manifest(self.version + 1), manifest)
        except FileExistsError as exc:
            raise ConcurrentUpdateError(
                f"{self.location} has moved on from version {self.version}"
            ) from exc
        self.version += 1

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table, commit, and read it back."""
        self.replace(name, df)
        self.commit()
        return self.read(name)

    def offer_views(self) -> None:
        """Register every table as a temporary view for ``spark.sql``."""
        for name in self.tables:
            register_view(name, self.read(name))

    def _latest_version(self) -> int:
        commits = [
            name
            for name in self._files.names(self._log)
            if re.fullmatch(r"\d+\.json", name)
        ]
        return max((int(name.removesuffix(".json")) for name in commits), default=0)

    def _manifest(self, version: int) -> str:
        return f"{self._log}/{version:08d}.json"

    def _entry(self, name: str) -> dict:
        if name not in self._tables:
            raise LookupError(f"there is no table {name} in {self.location}")
        return self._tables[name]

    def _stored_folders(self, name: str) -> list[str]:
        return self._tables[name]["folders"] if name in self._tables else []

    def _root(self, name: str) -> str:
        return f"{self.location}/{name.replace('.', '/')}"

    def _write(
        self,
        name: str,
        df: DataFrame,
        partitioning: Partitioning | None,
        grouped: bool = False,
    ) -> dict:
        write_dir = f"write={uuid4().hex}"
        output_path = f"{self._root(name)}/{write_dir}"
        if partitioning is None:
            df.write.options(**_WRITE_OPTIONS).parquet(output_path)
            return {
                "schema": df.schema.jsonValue(),
                "partitioning": None,
                "folders": [write_dir],
            }
        output_df = df.withColumn("period", partitioning.value())
        if partitioning.grain == "day" and not grouped:
            # Otherwise each task writes a small file per day. Unlike repartition, rebalance splits skewed partitions.
            output_df = output_df.hint("rebalance", "period")
        output_df.write.options(**_WRITE_OPTIONS).partitionBy("period").parquet(
            output_path
        )
        folders = [
            f"{write_dir}/{child}"
            for child in self._files.names(output_path)
            if child.startswith("period=")
        ]
        return {
            "schema": df.schema.jsonValue(),
            "partitioning": asdict(partitioning),
            "folders": folders,
        }


def register_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a temporary view: ``staging.trips`` becomes ``staging_trips``."""
    df.createOrReplaceTempView(name.replace(".", "_"))
    return df


def _parse_partition_date(folder: str) -> date | None:
    date_match = re.search(r"period=(\d{4}-\d\d-\d\d)$", folder)
    return date.fromisoformat(date_match[1]) if date_match else None


def _filter_partition_folders(
    folders: list[str], partitions: Collection[date]
) -> list[str]:
    selected_partitions = set(partitions)
    return [
        folder
        for folder in folders
        if _parse_partition_date(folder) in selected_partitions
    ]
