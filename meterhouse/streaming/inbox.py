"""A streaming file source for raw records, and replay of stored records through a streaming job."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.streaming import DataStreamWriter

from meterhouse.columns import STAGED_TO_RAW, STAGED_COLUMNS
from meterhouse.session import run_concurrently
from meterhouse.sources.files import FileSystemClient, as_glob
from meterhouse.sources.landing import file_lineage
from meterhouse.sources.schemas import TRIP_RECORDS
from meterhouse.sources.scratch import create_scratch_folder
from meterhouse.sources.sizing import tune_partition_sizes
from meterhouse.sources.warehouse import Warehouse

# Takes one stream per source and then a warehouse location.
StreamingJob = Callable[..., DataStreamWriter]

MAX_BATCH_BYTES = 16 << 30
_MAX_RECORDS_PER_FILE = 5_000_000
_POLL_SECONDS = 0.02


def read_inbox(
    spark: SparkSession,
    inbox: str,
    pattern: str = "*.parquet",
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream raw records from trip files matching ``pattern`` as they arrive in the ``inbox`` folder.

    A null ``filename`` is filled with the same value that a batch scan of the folder would assign.
    """
    # By default Spark ignores files modified over a week before the newest one, but all late files must be processed.
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": max_batch_bytes,
    }
    records = (
        spark.readStream.schema(TRIP_RECORDS)
        .options(**options)
        .parquet(f"{as_glob(inbox)}/{pattern}")
    )
    return records.withColumn(
        "filename", coalesce("filename", file_lineage(spark, inbox, pattern))
    )


def as_two_source_job(job: StreamingJob) -> StreamingJob:
    """Adapt a single-source job to run on the union of two streams."""
    return lambda first, second, location: job(first.union(second), location)


def replay(
    spark: SparkSession,
    job: StreamingJob,
    *table_paths: str,
    columns: Collection[str] = STAGED_COLUMNS,
    num_batches: int = 3,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> Warehouse:
    """Replay the tables at ``table_paths``, one per source, through ``job`` and return the resulting warehouse.

    Use this to test a job on historical data before pointing it at a live inbox. Each table is split into files in a
    scratch folder; listing the staged ``columns`` that the job reads keeps that copy small. The files are processed in
    about ``num_batches`` micro-batches, or more if ``max_batch_bytes`` requires it. The job is stopped after the first
    batch and restarted from its checkpoint.
    """

    def create_source_stream(table_path: str) -> DataFrame:
        inbox = _split_into_files(spark, table_path, columns, 2 * num_batches)
        # Allow 2.5 files' worth of bytes per batch, since file sizes vary slightly.
        batch_bytes = math.ceil(
            1.25 * FileSystemClient(spark, inbox).total_size(inbox) / num_batches
        )
        return read_inbox(
            spark, inbox, max_batch_bytes=min(batch_bytes, max_batch_bytes)
        )

    streams = run_concurrently(spark, create_source_stream, table_paths)
    location = create_scratch_folder(spark, "warehouse")

    def build_writer() -> DataStreamWriter:
        return job(*streams, location)

    # The very long trigger interval makes the first run process one batch and then idle until it is stopped.
    first_run = build_writer().trigger(processingTime="100000 days").start()
    try:
        while first_run.lastProgress is None and not first_run.awaitTermination(
            _POLL_SECONDS
        ):
            pass
    finally:
        first_run.stop()
    second_run = build_writer().trigger(availableNow=True).start()
    try:
        second_run.awaitTermination()
    finally:
        second_run.stop()
    return Warehouse(spark, location)


def _split_into_files(
    spark: SparkSession, table_path: str, columns: Collection[str], num_files: int
) -> str:
    """Copy a table to a new folder as about ``num_files`` files, or more if it is large, and return the path."""
    records = tune_partition_sizes(spark.read.schema(TRIP_RECORDS).parquet(table_path))
    inbox = f"{create_scratch_folder(spark, 'inbox')}/records"
    max_records = min(math.ceil(records.count() / num_files), _MAX_RECORDS_PER_FILE)
    df = records.withColumn("filename", expr("coalesce(filename, _metadata.file_name)"))
    df.select(*(STAGED_TO_RAW[name] for name in columns)).write.option(
        "maxRecordsPerFile", max_records
    ).parquet(inbox)
    return inbox
