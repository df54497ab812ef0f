"""Data quality checks that return their violations for inspection. An empty result means the check passed.

Multi-column checks cover all columns in one scan and report the failing column in ``column_name``. To evaluate
many checks at once, declare them as a suite instead; see :mod:`meterhouse.quality.suites`.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from meterhouse.columns import TRIP_KEY
from meterhouse.functions.conditions import (
    Value,
    any_of,
    exceeds_share,
    is_in,
    is_outside,
    matching_condition_names,
)
from meterhouse.operators.cleansing import ENDS_AFTER_START
from meterhouse.operators.combining import broadcast_if_small
from meterhouse.settings import CARD_PAYMENT, REFUND_PAYMENTS, ZERO_TIP_LIMIT

UNEXPLAINED_REFUND = (
    f"total_amount_usd < 0 and not {is_in('payment_type', REFUND_PAYMENTS)}"
)


def find_violating_rows(
    df: DataFrame, violation_conditions: Mapping[str, str]
) -> DataFrame:
    """Return each row once per column whose violation condition is true, with ``column_name`` as the first column."""
    violations_df = df.filter(any_of(*violation_conditions.values()))
    return violations_df.select(
        explode(matching_condition_names(violation_conditions)).alias("column_name"),
        "*",
    )


def violating_value(columns: Collection[str], data_type: str) -> Column:
    """Return the value of the column named by ``column_name`` in a row from :func:`find_violating_rows`."""
    cases = " ".join(
        f"when '{name}' then cast({name} as {data_type})" for name in columns
    )
    return expr(f"case column_name {cases} end")


def with_orphan_flag(
    df: DataFrame, column: str, parent_keys_df: DataFrame, flag_column: str
) -> DataFrame:
    """Flag rows whose non-null ``column`` is missing from ``parent_keys_df`` (one column, duplicates allowed)."""
    distinct_keys_df = broadcast_if_small(parent_keys_df.toDF("parent_key").distinct())
    joined_df = df.join(distinct_keys_df, expr(f"{column} = parent_key"), "left")
    return joined_df.withColumn(
        flag_column, expr(f"{column} is not null and parent_key is null")
    ).drop("parent_key")


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows with a null in a required column."""
    return find_violating_rows(df, {name: f"{name} is null" for name in columns})


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values that occur more than once, with their ``row_count``."""
    counts_df = (
        df.filter(f"{column} is not null")
        .groupBy(column)
        .agg(expr("count(*) as row_count"))
    )
    return counts_df.filter("row_count > 1")


def check_accepted_values(
    df: DataFrame, accepted_values: Mapping[str, Collection[Value]]
) -> DataFrame:
    """Return each column's distinct invalid values as a ``bad_value`` string with a ``row_count``. Nulls pass."""
    violations_df = find_violating_rows(
        df,
        {
            name: f"not {is_in(name, values)}"
            for name, values in accepted_values.items()
        },
    )
    bad_value = violating_value(accepted_values, "string").alias("bad_value")
    return violations_df.groupBy("column_name", bad_value).agg(
        expr("count(*) as row_count")
    )


def check_between(
    df: DataFrame,
    ranges: Mapping[str, tuple[Value, Value]],
    strictly: bool = False,
    where: str = "true",
) -> DataFrame:
    """Return out-of-range rows that match ``where``. Nulls pass, and bounds are inclusive unless ``strictly``."""
    return find_violating_rows(
        df.filter(where),
        {name: is_outside(name, *bounds, strictly) for name, bounds in ranges.items()},
    )


def check_relationships(
    df: DataFrame, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return rows with a foreign key that has no matching parent key. Nulls pass."""
    flag_columns = {name: f"{name}_is_orphan" for name in parent_keys}
    for name, keys_df in parent_keys.items():
        df = with_orphan_flag(df, name, keys_df, flag_columns[name])
    return find_violating_rows(df, flag_columns).drop(*flag_columns.values())


def check_negative_revenue(fact_df: DataFrame) -> DataFrame:
    """Return trips with a negative total and a non-null payment type that is not a refund type."""
    return fact_df.filter(UNEXPLAINED_REFUND)


def check_pickup_before_dropoff(trips_df: DataFrame) -> DataFrame:
    """Return trips whose dropoff is not after pickup. ``fault`` marks the timestamps as ``equal`` or ``reversed``."""
    fault = expr("if(pickup_datetime = dropoff_datetime, 'equal', 'reversed')")
    return trips_df.filter(f"not {ENDS_AFTER_START}").withColumn("fault", fault)


def check_key_collisions(cleansed_df: DataFrame) -> DataFrame:
    """Return duplicate trip keys with their row and file counts. Run this before deduplication removes them."""
    counts_df = cleansed_df.groupBy(*TRIP_KEY).agg(
        expr("count(*) as row_count"),
        expr("count(distinct source_filename) as file_count"),
    )
    return counts_df.filter("row_count > 1")


def zero_tip_rate(fact_df: DataFrame, threshold: float = ZERO_TIP_LIMIT) -> DataFrame:
    """Count total and zero-tip card trips in one row. ``status`` is ``warn`` if the zero-tip rate exceeds ``threshold``."""
    counts_df = fact_df.filter(f"payment_type = {CARD_PAYMENT}").selectExpr(
        "count(*) as total_cc_trips",
        "count_if(tip_amount_usd = 0) as zero_tip_cc_trips",
    )
    exceeds_threshold = exceeds_share("zero_tip_cc_trips", "total_cc_trips", threshold)
    return counts_df.withColumn(
        "status", expr(f"if({exceeds_threshold}, 'warn', 'pass')")
    )


def check_zero_tip_rate(
    fact_df: DataFrame, threshold: float = ZERO_TIP_LIMIT
) -> DataFrame:
    """Return the counts from :func:`zero_tip_rate` if the rate exceeds ``threshold``, otherwise no rows."""
    return zero_tip_rate(fact_df, threshold).filter("status = 'warn'").drop("status")
