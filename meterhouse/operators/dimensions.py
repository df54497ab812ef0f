"""The zone and date dimensions, and calendar attributes for any table with a time column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, dayofmonth, lit, month, year

from meterhouse.functions import clock
from meterhouse.functions.keys import surrogate_key
from meterhouse.settings import REPORTING_PERIOD, Period


def with_date_parts(rows: DataFrame, time: str) -> DataFrame:
    """Add ``date_day``, ``year``, ``month``, ``day_of_month`` and ``hour_of_day``."""
    day = clock.day_of(time)
    return rows.withColumns(
        {
            "date_day": day,
            "year": year(day).cast("long"),
            "month": month(day).cast("long"),
            "day_of_month": dayofmonth(day).cast("long"),
            "hour_of_day": clock.hour_of(time),
        }
    )


def with_weekday(rows: DataFrame, time: str) -> DataFrame:
    """Add ``day_of_week_num``, with Sunday as 0, and ``day_of_week_name``."""
    return rows.withColumns(
        {
            "day_of_week_num": clock.weekday_number(time),
            "day_of_week_name": clock.weekday_name(time),
        }
    )


def with_iso_week(rows: DataFrame, time: str) -> DataFrame:
    """Add ``iso_week``, the week number without its year."""
    return rows.withColumn("iso_week", clock.iso_week(time))


def with_weekend_flag(rows: DataFrame, time: str) -> DataFrame:
    """Add ``is_weekend``, which is true on Saturday and Sunday."""
    return rows.withColumn("is_weekend", clock.is_weekend(time))


def date_spine(spark: SparkSession, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Generate one ``date_day`` row for each day of ``period``."""
    offsets = spark.range(period.days, numPartitions=1)
    return offsets.select(
        date_add(lit(period.start), col("id").cast("int")).alias("date_day")
    )


def dim_date(spark: SparkSession, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Build the date dimension: one row per day of ``period``, with calendar attributes."""
    days = date_spine(spark, period)
    for add_attributes in (
        with_date_parts,
        with_weekday,
        with_iso_week,
        with_weekend_flag,
    ):
        days = add_attributes(days, "date_day")
    return days.drop("hour_of_day")


def with_surrogate_key(rows: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Add a surrogate key, hashed from ``columns`` only, as the first column."""
    return rows.select(surrogate_key(columns).alias(name), "*")


def dim_zone(zones: DataFrame) -> DataFrame:
    """Add ``zone_key`` to staged zones. It depends only on ``location_id``, since zone names are not unique."""
    return with_surrogate_key(zones, "zone_key", ["location_id"])
