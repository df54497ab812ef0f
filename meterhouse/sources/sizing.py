"""Partition size tuning that bounds the trip data per task, regardless of table size.

A trip takes about 20 bytes in Parquet and 250 to 500 bytes in a sort. With Spark's default 128 MB splits, or a fixed
number of shuffle partitions, a task would sort gigabytes of data and spill to disk.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

SPLIT_BYTES = 16 << 20

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def tune_partition_sizes(df: DataFrame) -> DataFrame:
    """Configure the session to bound input and shuffle partition sizes for a file scan, and return ``df`` unchanged.

    Settings that already give smaller partitions are kept, and nothing changes if the input fits in one split. Changes
    persist for the session, because Spark only reads these settings when an action runs.
    """
    input_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    if input_bytes <= SPLIT_BYTES:
        return df
    conf = df.sparkSession.conf
    for key, max_bytes in {
        SPLIT_SETTING: SPLIT_BYTES,
        ADVISORY_PARTITION_SIZE_SETTING: 2 * SPLIT_BYTES,
    }.items():
        if _parse_bytes(conf.get(key)) > max_bytes:
            conf.set(key, max_bytes)
    # A trip is three times as large in a shuffle as in Parquet. Adaptive query execution coalesces small partitions.
    num_partitions = 2 * input_bytes // SPLIT_BYTES + 1
    if num_partitions > int(
        conf.get(PARTITIONS_SETTING, None) or conf.get("spark.sql.shuffle.partitions")
    ):
        conf.set(PARTITIONS_SETTING, num_partitions)
    return df


def _parse_bytes(size_str: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size_str.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
