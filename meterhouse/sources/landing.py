"""Readers for the trip files that vendors deliver to a landing folder.

A trip file is a Parquet file or a folder of Parquet part files. Its path relative to the landing folder populates the
``filename`` column. Newer filenames must sort after older ones, because their records supersede earlier records.
"""

from __future__ import annotations

from collections.abc import Container
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StructType

from meterhouse.functions.amounts import total
from meterhouse.operators.combining import union_all
from meterhouse.operators.staging import conform_trips
from meterhouse.session import run_concurrently
from meterhouse.sources.files import FileSystemClient, as_glob
from meterhouse.sources.schemas import TRIP_FILE
from meterhouse.sources.sizing import tune_partition_sizes


def scan_parquet_glob(spark: SparkSession, landing: str, pattern: str) -> DataFrame:
    """Read all files matching ``pattern`` with the current schema, adding each record's source ``filename``.

    The pattern is case-sensitive and relative to ``landing``, and ``*`` does not match ``/``. Returns an empty
    DataFrame if no files match.
    """
    raw_df = tune_partition_sizes(
        spark.read.schema(TRIP_FILE).parquet(
            *_list_matching_paths(spark, landing, pattern)
        )
    )
    return raw_df.withColumn("filename", file_lineage(spark, landing, pattern))


def scan_union_by_name(
    spark: SparkSession, landing: str, pattern: str, skip: Container[str] = ()
) -> DataFrame:
    """Like :func:`scan_parquet_glob`, but handles schema drift (added, removed, reordered or retyped columns).

    Spark's schema merging fails when a column changes type, so this reads one footer per file and then runs one scan
    per distinct schema. Files named in ``skip`` are never opened.
    """
    paths = _list_matching_paths(spark, landing, pattern, skip)
    paths_by_schema: dict[StructType, list[str]] = {} if paths else {TRIP_FILE: []}
    for path, schema in zip(
        paths,
        run_concurrently(spark, lambda path: spark.read.parquet(path).schema, paths),
    ):
        paths_by_schema.setdefault(schema, []).append(path)
    filename = file_lineage(spark, landing, pattern)
    raw_dfs = (
        tune_partition_sizes(spark.read.schema(schema).parquet(*files))
        for schema, files in paths_by_schema.items()
    )
    return union_with_current_schema(
        *(df.withColumn("filename", filename) for df in raw_dfs)
    )


def file_lineage(spark: SparkSession, landing: str, pattern: str) -> Column:
    """Return each row's source path relative to ``landing``, truncated to ``pattern``'s depth to omit part files."""
    start_pos = len(FileSystemClient(spark, landing).uri(landing).rstrip("/")) + 2
    path_expr = f"substring_index(substr(_metadata.file_path, {start_pos}), '/', {_path_depth(pattern)})"
    return expr(
        f"if(contains(_metadata.file_path, '%'), url_decode(replace({path_expr}, '+', '%2B')), {path_expr})"
    )


def union_with_current_schema(*raw_dfs: DataFrame) -> DataFrame:
    """Conform raw DataFrames to the current schema and union them."""
    return union_all(map(conform_trips, raw_dfs))


def file_summary(raw_df: DataFrame) -> DataFrame:
    """Return the row count, first and last pickup times and total revenue per file, before cleansing."""
    return raw_df.groupBy(col("filename").alias("source_filename")).agg(
        count("*").alias("row_count"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
        total("total_amount").alias("total_revenue_usd"),
    )


def _list_matching_paths(
    spark: SparkSession, landing: str, pattern: str, skip: Container[str] = ()
) -> list[str]:
    paths = FileSystemClient(spark, landing).matching(f"{as_glob(landing)}/{pattern}")
    return [
        as_glob(path)
        for path in paths
        if "/".join(path.split("/")[-_path_depth(pattern) :]) not in skip
    ]


def _path_depth(pattern: str) -> int:
    return len(PurePosixPath(pattern.strip("/")).parts)
