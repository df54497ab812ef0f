"""Base trip datasets for reports and analyses. Each function takes raw records."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from meterhouse.columns import STAGED_COLUMNS, TRIP_KEY
from meterhouse.operators.cleansing import (
    ENDS_AFTER_START,
    cleanse_trips,
    filter_time_window,
)
from meterhouse.operators.dedupe import drop_suspects, prune_columns, preferred_records
from meterhouse.operators.staging import rename_trips, stage_trips
from meterhouse.settings import DEFAULT_RULES, REPORTING_PERIOD, Period, Rules


def get_cleansed_records(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stage and cleanse raw records, flagging suspect rows and keeping duplicates."""
    return cleanse_trips(stage_trips(raw), rules)


def get_trusted_trips(
    raw: DataFrame,
    columns: Collection[str] = STAGED_COLUMNS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return trip fact rows without labels or measures. Pass only the required ``columns`` to reduce shuffle size."""
    return drop_suspects(
        preferred_records(prune_columns(get_cleansed_records(raw, rules), columns))
    )


def get_valid_time_records(
    raw: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return unrounded records with valid timestamps, regardless of their amounts. Duplicates are kept."""
    return filter_time_window(rename_trips(raw), period).filter(ENDS_AFTER_START)


def get_distinct_rides(raw: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return the distinct trip keys of :func:`get_valid_time_records`. A ride counts even if its fare is suspect."""
    return get_valid_time_records(raw, period).select(*TRIP_KEY).distinct()


def plausible_records(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter :func:`get_valid_time_records` to positive, in-bounds distances and fares. Duplicates are kept."""
    return get_valid_time_records(raw, rules.period).filter(
        f"trip_distance_miles > 0 and trip_distance_miles <= {rules.bounds.max_distance}"
        f" and fare_amount_usd > 0 and fare_amount_usd <= {rules.bounds.max_fare}"
    )
