"""Data quality check suites for landed data and the built warehouse."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from meterhouse import settings, tables
from meterhouse.columns import STAGED_TO_RAW, TIME_COLUMNS, TRIP_KEY
from meterhouse.functions.conditions import Value, is_in, is_outside
from meterhouse.functions.keys import trip_id
from meterhouse.operators.cleansing import ENDS_AFTER_START
from meterhouse.quality import checks
from meterhouse.quality.findings import (
    WARN,
    Check,
    ForeignKeyCheck,
    QueryCheck,
    RowCheck,
    RatioCheck,
    UniqueCheck,
)
from meterhouse.settings import REPORTING_PERIOD, Period

REQUIRED_RAW_COLUMNS = tuple(STAGED_TO_RAW[name] for name in TRIP_KEY)

ACCEPTED_RAW_VALUES = {
    "vendorid": settings.VENDORS,
    "ratecodeid": settings.RATE_CODES,
    "store_and_fwd_flag": settings.STORE_AND_FORWARD_FLAGS,
    "payment_type": settings.PAYMENT_TYPES,
}


def raw_time_ranges(
    period: Period = REPORTING_PERIOD,
) -> dict[str, tuple[Value, Value]]:
    """Return the valid range of each raw timestamp. The period end is inclusive here, though cleansing excludes it."""
    return {
        STAGED_TO_RAW[column]: (period.start, period.end) for column in TIME_COLUMNS
    }


def not_null(table: str, column: str, name: str = "not_null") -> RowCheck:
    """Build a check that counts each row with a null value as a violation."""
    return RowCheck(table, column, name, f"{column} is null")


def accepted_values(table: str, column: str, values: Collection[Value]) -> RowCheck:
    """Build a check that counts each distinct value not in ``values`` as a violation. Nulls pass."""
    return RowCheck(
        table, column, "accepted_values", f"not {is_in(column, values)}", per_value=True
    )


def in_range(
    table: str, column: str, low: Value, high: Value, severity: str = WARN
) -> RowCheck:
    """Build a check that counts each row outside the inclusive range as a violation. Nulls pass."""
    return RowCheck(
        table, column, "in_range", is_outside(column, low, high), severity=severity
    )


def primary_key_checks(table: str, column: str) -> list[Check]:
    """Return uniqueness and not-null checks for a primary key column."""
    return [UniqueCheck(table, column), not_null(table, column)]


def lookup_checks(table: str, key_column: str, label_column: str) -> list[Check]:
    """Return primary key and not-null label checks for a lookup table. Duplicate keys would cause join fan-out."""
    return [*primary_key_checks(table, key_column), not_null(table, label_column)]


def landed_trip_checks(period: Period = REPORTING_PERIOD) -> list[RowCheck]:
    """Return checks for raw records. Out-of-range timestamps only warn, as monthly files routinely contain a few."""
    return [
        *(not_null(tables.RAW_TRIPS, column) for column in REQUIRED_RAW_COLUMNS),
        *(
            accepted_values(tables.RAW_TRIPS, column, values)
            for column, values in ACCEPTED_RAW_VALUES.items()
        ),
        *(
            in_range(tables.RAW_TRIPS, column, *limits)
            for column, limits in raw_time_ranges(period).items()
        ),
    ]


def source_checks(period: Period = REPORTING_PERIOD) -> list[Check]:
    """Return checks for the raw trips and lookup tables."""
    return [
        *landed_trip_checks(period),
        *lookup_checks(tables.RAW_ZONES, "locationid", "borough"),
        *lookup_checks(
            tables.RAW_PAYMENT_TYPES, "payment_type_code", "payment_type_label"
        ),
        *lookup_checks(tables.RAW_RATE_CODES, "rate_code_id", "rate_code_label"),
    ]


def warehouse_checks(*table_names: str) -> list[Check]:
    """Return checks for the built relations, limited to ``table_names`` if any are given."""
    fact = tables.TRIP_FACT
    zone_mart = tables.REVENUE_BY_PICKUP_ZONE
    payment_mart = tables.PAYMENT_TYPE_BEHAVIOR
    fact_row_check = partial(RowCheck, fact, row_id="trip_surrogate_id")
    paid_by_card = f"payment_type = {settings.CARD_PAYMENT}"
    has_zero_tip = "tip_amount_usd = 0"
    all_checks = [
        QueryCheck(
            tables.CLEANSED,
            "trip_surrogate_id",
            "key_collisions",
            _find_key_collisions,
            severity=WARN,
        ),
        *primary_key_checks(tables.DEDUPED, "trip_surrogate_id"),
        *primary_key_checks(tables.ENRICHED, "trip_surrogate_id"),
        UniqueCheck(fact, "trip_surrogate_id", "trip_key_unique"),
        not_null(fact, "trip_surrogate_id"),
        ForeignKeyCheck(
            fact,
            "pickup_location_id",
            "fact_zone_known",
            tables.DIM_ZONE,
            "location_id",
        ),
        fact_row_check(
            "dropoff_datetime", "pickup_before_dropoff", f"not {ENDS_AFTER_START}"
        ),
        fact_row_check(
            "total_amount_usd",
            "negative_revenue",
            checks.UNEXPLAINED_REFUND,
            severity=WARN,
        ),
        RatioCheck(
            fact,
            "tip_amount_usd",
            "zero_tip_rate",
            paid_by_card,
            has_zero_tip,
            settings.ZERO_TIP_LIMIT,
            severity=WARN,
        ),
        *lookup_checks(
            tables.STAGED_PAYMENT_TYPES, "payment_type", "payment_type_label"
        ),
        *lookup_checks(tables.STAGED_RATE_CODES, "rate_code_id", "rate_code_label"),
        *primary_key_checks(tables.DIM_ZONE, "zone_key"),
        *primary_key_checks(tables.DIM_ZONE, "location_id"),
        *primary_key_checks(tables.DIM_DATE, "date_day"),
        UniqueCheck(zone_mart, "pickup_location_id"),
        not_null(zone_mart, "pickup_location_id", "mart_zone_not_null"),
        ForeignKeyCheck(
            zone_mart,
            "pickup_location_id",
            "mart_zone_known",
            tables.DIM_ZONE,
            "location_id",
        ),
        UniqueCheck(payment_mart, "payment_type"),
        not_null(payment_mart, "payment_type", "mart_payment_not_null"),
        ForeignKeyCheck(
            payment_mart,
            "payment_type",
            "mart_payment_known",
            tables.STAGED_PAYMENT_TYPES,
            "payment_type",
        ),
    ]
    return [
        check for check in all_checks if not table_names or check.table in table_names
    ]


def _find_key_collisions(cleansed: DataFrame) -> DataFrame:
    return checks.check_key_collisions(cleansed).select(
        trip_id().alias("bad_value"), "row_count"
    )
