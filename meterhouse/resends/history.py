"""Per-trip audit trails: version history by source file and charge reversal matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, row_number

from meterhouse.columns import TRIP_KEY, TRIP_SORT_KEY
from meterhouse.functions.amounts import TOTAL_TYPE


def build_version_history(staged: DataFrame) -> DataFrame:
    """Return one version per non-null trip key and file, with the change in total from the previous version.

    Versions are numbered in filename order. Duplicates within a file are aggregated first, so each window partition
    has at most one row per file.
    """
    versions = (
        staged.dropna(subset=TRIP_KEY)
        .groupBy(*TRIP_SORT_KEY, "source_filename")
        .agg(
            count("*").alias("record_count"),
            F.max("total_amount_usd").alias("total_amount_usd"),
        )
    )
    window = Window.partitionBy(*TRIP_SORT_KEY).orderBy("source_filename")
    return versions.select(
        *TRIP_KEY,
        "source_filename",
        row_number().over(window).cast("long").alias("version_no"),
        "record_count",
        "total_amount_usd",
        (col("total_amount_usd") - lag("total_amount_usd").over(window))
        .cast(TOTAL_TYPE)
        .alias("total_change_usd"),
        lead("source_filename").over(window).alias("replaced_by"),
    )


def match_reversals(staged: DataFrame) -> DataFrame:
    """Return charge, reversal and matched counts and the net amount for each trip key and amount with a reversal.

    Each reversal offsets one charge of the same amount, so matching needs only counts rather than a self-join.
    """
    counts_by_amount = (
        staged.filter("total_amount_usd != 0")
        .groupBy(*TRIP_KEY, F.abs("total_amount_usd").alias("amount_usd"))
        .agg(
            expr("count_if(total_amount_usd > 0) as charge_count"),
            expr("count_if(total_amount_usd < 0) as reversal_count"),
        )
    )
    return counts_by_amount.filter("reversal_count > 0").selectExpr(
        "*",
        "least(charge_count, reversal_count) as matched_count",
        f"cast(amount_usd * (charge_count - reversal_count) as {TOTAL_TYPE}) as net_amount_usd",
    )
