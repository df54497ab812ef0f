"""Streaming sinks that write each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from meterhouse.sources.warehouse import Warehouse

_PROGRESS = "stream"


def commit_each_batch(
    stream: DataFrame,
    location: str,
    batch_fn: Callable[[Warehouse, DataFrame], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return an unstarted writer that calls ``batch_fn`` on every micro-batch and commits its writes atomically.

    The batch ID is part of that commit. If the job fails between the commit and Spark's own checkpoint, the replayed
    batch is detected and skipped. The checkpoint is stored under ``location``, which only this stream may use.

    Spark plans a batch before ``batch_fn`` receives it, so filter ``stream`` and prune its columns beforehand.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(batch.sparkSession, location)
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress = warehouse.notes.get(
            _PROGRESS, {"query_id": query_id, "batch_id": -1}
        )
        if progress["query_id"] != query_id:
            raise RuntimeError(
                f"the tables in {location} were filled from another checkpoint; use a new location"
            )
        if batch_id <= progress["batch_id"]:
            # Stateful operators save their state only when their output is consumed.
            batch.write.format("noop").mode("append").save()
            return
        batch_fn(warehouse, batch)
        warehouse.notes[_PROGRESS] = {"query_id": query_id, "batch_id": batch_id}
        warehouse.commit()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{location}/_checkpoint")


def overwrite_each_batch(
    aggregate: DataFrame, location: str, name: str
) -> DataStreamWriter:
    """Return a writer that overwrites the table ``name`` with the complete ``aggregate`` after every batch."""
    return commit_each_batch(
        aggregate,
        location,
        lambda warehouse, df: warehouse.replace(name, df),
        "complete",
    )
