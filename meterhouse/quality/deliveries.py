"""Quality metrics for vendor deliveries: timeliness, duplication, completeness and plausibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, lead, months_between

from meterhouse.columns import TRIP_KEY
from meterhouse.functions.amounts import total_or_zero
from meterhouse.functions.clock import day_of, hour_start, month_of
from meterhouse.functions.conditions import literal, matching_condition_names
from meterhouse.settings import DEFAULT_RULES, REPORTING_PERIOD, Period, SuspectBounds


def pickup_month_distribution(df: DataFrame) -> DataFrame:
    """Return the record count, share of the file and number of distinct pickup dates per file and pickup month.

    ``months_off`` is the offset from the file's main month, the one with the most records. A monthly file always
    has a few out-of-month records, and each of their pickup dates is a partition that a merge has to rewrite.
    """
    daily_df = df.groupBy(
        "source_filename", day_of("pickup_datetime").alias("day")
    ).count()
    monthly_df = daily_df.groupBy(
        "source_filename", month_of("day").alias("pickup_month")
    ).agg(expr("sum(count) as record_count"), expr("count(day) as days_touched"))
    file_window = Window.partitionBy("source_filename")
    main_month = expr(
        "max(if(pickup_month is null, null, struct(record_count, pickup_month)))"
    ).over(file_window)
    return monthly_df.withColumns(
        {
            "file_share": col("record_count") / F.sum("record_count").over(file_window),
            "months_off": months_between(
                "pickup_month", main_month["pickup_month"]
            ).cast("long"),
        }
    )


def resend_rates(
    cleansed_df: DataFrame, spike_factor: int = 2, min_duplicates: int = 5
) -> DataFrame:
    """Return the count and rate of duplicate records that deduplication will remove, per vendor and pickup date.

    Some duplicates are normal. ``is_spike`` flags days with at least ``min_duplicates`` and a rate above
    ``spike_factor`` times the vendor's ``usual_share``, which suggests a connection outage or a faulty delivery.
    """
    key_counts_df = cleansed_df.groupBy(*TRIP_KEY).count()
    daily_df = key_counts_df.groupBy(
        "vendor_id", day_of("pickup_datetime").alias("pickup_date")
    ).agg(expr("sum(count) as record_count"), expr("sum(count - 1) as surplus_records"))
    vendor_window = Window.partitionBy("vendor_id")
    rates_df = daily_df.withColumns(
        {
            "surplus_share": expr("surplus_records / record_count"),
            "usual_share": F.sum("surplus_records").over(vendor_window)
            / F.sum("record_count").over(vendor_window),
        }
    )
    is_spike = f"surplus_records >= {min_duplicates} and surplus_share > {spike_factor} * usual_share"
    return rates_df.withColumn("is_spike", expr(is_spike))


def find_vendor_gaps(
    df: DataFrame, period: Period = REPORTING_PERIOD, min_hours: int = 3
) -> DataFrame:
    """Return gaps of at least ``min_hours`` clock hours within ``period`` in which a vendor has no pickups.

    All pickups in ``df`` must fall within ``period``. Leading and trailing gaps are included. ``silent_until`` is the
    start of the next hour with a pickup, or the end of the period.
    """
    active_hours_df = (
        df.select("vendor_id", hour_start("pickup_datetime").alias("busy_hour"))
        .dropna()
        .distinct()
    )
    vendor_window = Window.partitionBy("vendor_id").orderBy("busy_hour")
    adjacent_hours = {
        "previous": lag("busy_hour").over(vendor_window),
        "following": lead("busy_hour").over(vendor_window),
    }
    preceding_gap = (
        f"coalesce(previous + interval 1 hour, {literal(period.start)}), busy_hour"
    )
    trailing_gap = f"busy_hour + interval 1 hour, if(`following` is null, {literal(period.end)}, null)"
    return (
        active_hours_df.withColumns(adjacent_hours)
        .selectExpr(
            "vendor_id",
            f"stack(2, {preceding_gap}, {trailing_gap}) as (silent_from, silent_until)",
        )
        .withColumn(
            "silent_hours", expr("(silent_until - silent_from) div interval 1 hour")
        )
        .filter(col("silent_hours") >= max(min_hours, 1))
    )


def suspect_reasons(
    deduped_df: DataFrame, bounds: SuspectBounds = DEFAULT_RULES.bounds
) -> DataFrame:
    """Return the suspect trip count and withheld revenue per vendor and ``reason`` (the violated bound).

    A trip can violate several bounds. ``sole_reason_trips`` counts trips that would pass if only that bound were removed.
    """
    reason_conditions = {}
    for column, (low, high) in bounds.ranges.items():
        reason_conditions[f"{column}_too_low"] = f"{column} < {literal(low)}"
        reason_conditions[f"{column}_too_high"] = f"{column} > {literal(high)}"
    suspect_df = deduped_df.filter("is_suspect_row").withColumn(
        "reasons", matching_condition_names(reason_conditions)
    )
    return (
        suspect_df.withColumn("reason", explode("reasons"))
        .groupBy("vendor_id", "reason")
        .agg(
            expr("count(*) as trip_count"),
            expr("count_if(size(reasons) = 1) as sole_reason_trips"),
            total_or_zero("total_amount_usd").alias("withheld_revenue_usd"),
        )
    )
