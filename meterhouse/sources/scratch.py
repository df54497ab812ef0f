"""Scratch space for intermediate results, on storage that survives executor loss."""

from __future__ import annotations

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from meterhouse.sources.files import FileSystemClient, as_glob


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends.

    Only a session on a single machine may leave that setting out; it then uses the system's temporary folder.
    """
    scratch_root = _get_shared_folder(spark)
    return FileSystemClient(spark, scratch_root).make_temporary_folder(
        scratch_root, f"meterhouse-{purpose}"
    )


def short_lived_folder(
    spark: SparkSession, purpose: str
) -> AbstractContextManager[str]:
    """Like :func:`create_scratch_folder`, but scoped to a ``with`` block. Do not read from the folder afterwards."""
    scratch_root = _get_shared_folder(spark)
    return FileSystemClient(spark, scratch_root).short_lived_folder(
        scratch_root, f"meterhouse-{purpose}"
    )


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to an empty ``folder`` (a new scratch folder by default) and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also supports column pruning
    and produces files whose size can be checked before a broadcast.
    """
    output_path = f"{folder or create_scratch_folder(df.sparkSession, 'step')}/rows"
    df.write.parquet(output_path)
    return df.sparkSession.read.schema(df.schema).parquet(as_glob(output_path))


def _get_shared_folder(spark: SparkSession) -> str:
    scratch_root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_root = f"file:{tempfile.gettempdir()}"
    return scratch_root
