"""Record-level edge case tests for staging, cleansing, deduplication and enrichment."""

import hashlib
import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from meterhouse.columns import STAGED_COLUMNS, TRIP_KEY
from meterhouse.operators import (
    cleansing,
    dedupe,
    dimensions,
    enrichment,
    marts,
    staging,
)
from meterhouse.operators.populations import get_cleansed_records, get_trusted_trips
from meterhouse.settings import Period, Rules, SuspectBounds
from meterhouse.sources.dataset import Dataset
from tests.records import (
    MONDAY,
    RATE_CODES,
    to_multiset,
    make_lookup_table,
    make_raw_trips,
    make_record,
    make_staged_payment_types,
    make_staged_zones,
    values,
)


def enriched(spark, *records):
    return enrichment.enrich_trips(
        dedupe.dedupe_trips(get_cleansed_records(make_raw_trips(spark, *records))),
        make_staged_zones(spark),
        make_staged_payment_types(spark),
        spark.createDataFrame(
            make_lookup_table(RATE_CODES, "rate_code_id", "rate_code_label")
        ),
    )


def test_staging_matches_columns_case_insensitively_and_casts_types(spark):
    legacy_df = spark.createDataFrame(
        [("x", 2.5, 3.5, 1.005, 2), ("y", math.nan, None, None, None)],
        "Surprise string, Passenger_Count double, RatecodeID double, Airport_fee double, VendorID int",
    )
    staged_df = staging.stage_trips(legacy_df)
    assert staged_df.columns == list(STAGED_COLUMNS)
    columns = (
        "vendor_id",
        "passenger_count",
        "rate_code_id",
        "airport_fee_usd",
        "cbd_congestion_fee_usd",
    )
    assert values(staged_df, *columns) == [
        (2, 2, 4, Decimal("1.00"), None),
        (None,) * 5,
    ]


def test_staging_raises_on_passenger_count_overflow(spark):
    with pytest.raises(SparkRuntimeException, match="passenger_count"):
        staging.stage_trips(
            spark.createDataFrame([(1e19,)], "passenger_count double")
        ).collect()


@pytest.mark.parametrize(
    ("changes", "outcome"),
    [
        ({}, "clean"),
        ({"pickup": datetime(2026, 1, 1)}, "clean"),
        ({"pickup": datetime(2025, 12, 31, 23, 59, 59)}, "outside_period"),
        ({"dropoff": datetime(2026, 4, 1)}, "outside_period"),
        ({"dropoff": MONDAY}, "time_order"),
        ({"dropoff": None}, "missing_time"),
        (
            {"pickup": None, "dropoff": datetime(2030, 1, 1)},
            "missing_time,outside_period",
        ),
        ({"distance": -0.01}, "bad_distance"),
        ({"distance": -0.004}, "clean"),
        ({"distance": 100.0}, "clean"),
        ({"distance": 100.01}, "suspect"),
        ({"distance": None, "fare": math.nan}, "bad_distance,bad_fare"),
        ({"fare": -10.01}, "bad_fare"),
        ({"fare": -10.0}, "suspect"),
        ({"fare": 0.0}, "clean"),
        ({"fare": 1000.0}, "clean"),
        ({"fare": 1000.01}, "suspect"),
        ({"passengers": None, "vendor": None, "origin": None, "total": None}, "clean"),
        ({"passengers": 8}, "clean"),
        ({"passengers": 9}, "suspect"),
    ],
)
def test_record_is_either_cleansed_or_rejected_with_reasons(spark, changes, outcome):
    staged_df = staging.stage_trips(make_raw_trips(spark, make_record(**changes)))
    statuses = [
        "suspect" if flag else "clean"
        for flag in values(cleansing.cleanse_trips(staged_df), "is_suspect_row")
    ]
    assert statuses + values(cleansing.get_rejected_trips(staged_df), "reasons") == [
        outcome
    ]


def test_cleansing_rules_are_configurable(spark):
    rules = Rules(
        Period(date(2025, 1, 1), date(2025, 2, 1)),
        SuspectBounds(min_fare=-50, max_distance=4.99),
        -40,
    )
    last_year = MONDAY.replace(year=2025)
    raw_df = make_raw_trips(
        spark,
        make_record(),
        make_record(last_year),
        make_record(last_year, fare=-30.0, distance=4.99),
    )
    assert values(
        get_cleansed_records(raw_df, rules), "fare_amount_usd", "is_suspect_row"
    ) == [(-30, False), (20, True)]


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        ({"file": "02", "total": 1.0}, {}),
        ({"file": "02", "fare": -5.0}, {}),
        ({"file": "\U0001f695"}, {"file": "Ａ"}),
        ({}, {"fare": -5.0, "total": 99.0}),
        ({"total": 25.0, "passengers": 2}, {}),
        ({"total": -1.0}, {"total": None}),
        ({}, {"passengers": None}),
        ({}, {"cbd_congestion_fee": 0.75}),
    ],
)
def test_dedupe_keeps_preferred_record_regardless_of_input_order(spark, winner, loser):
    expected = to_multiset(
        get_cleansed_records(make_raw_trips(spark, make_record(**winner)))
    )
    for duplicates in ((winner, loser), (loser, winner, loser)):
        cleansed_df = get_cleansed_records(
            make_raw_trips(spark, *(make_record(**changes) for changes in duplicates))
        )
        assert to_multiset(dedupe.preferred_records(cleansed_df)) == expected


def test_trusted_trips_exclude_trip_with_suspect_correction(spark):
    assert get_trusted_trips(
        make_raw_trips(spark, make_record(), make_record(file="02", fare=-5.0))
    ).isEmpty()


def test_dedupe_key_is_null_safe_and_distinguishes_milliseconds(spark):
    shifted_record = make_record(MONDAY + timedelta(milliseconds=1))
    raw_df = make_raw_trips(
        spark,
        make_record(),
        shifted_record,
        make_record(vendor=None),
        make_record(vendor=None),
    )
    ids = values(dedupe.dedupe_trips(get_cleansed_records(raw_df)), "trip_surrogate_id")
    assert len(ids) == len(set(ids)) == 3
    assert "1767607200000000_1800000000_4_56_1" in ids


def test_with_surrogate_key_adds_md5_of_trip_key(spark):
    keyed_df = dimensions.with_surrogate_key(
        get_cleansed_records(make_raw_trips(spark, make_record())), "id", TRIP_KEY
    )
    assert values(keyed_df, "id") == [
        hashlib.md5(b"1-2026-01-05 10:00:00-2026-01-05 10:30:00-4-56").hexdigest()
    ]


@pytest.mark.parametrize(
    "needed", [(), ("total_amount_usd",), marts.HOURLY_INPUTS, marts.TIP_INPUTS]
)
def test_column_pruning_preserves_required_columns(spark, folders, needed):
    raw_df = Dataset(spark, folders["odd"]).trips()
    pruned_df = get_trusted_trips(raw_df.repartition(5), needed)
    full_df = get_trusted_trips(raw_df)
    assert len(pruned_df.columns) < len(full_df.columns)
    assert to_multiset(pruned_df.select(*TRIP_KEY, *needed)) == to_multiset(
        full_df.select(*TRIP_KEY, *needed)
    )


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        (
            {},
            {
                "trip_duration_minutes": 30,
                "average_speed_mph": 10.0,
                "tip_pct_of_fare": 20.0,
            },
        ),
        (
            {},
            {
                "pickup_borough": "Centre",
                "dropoff_zone_name": "Twin Park",
                "payment_type_label": "Card",
            },
        ),
        (
            {
                "pickup": MONDAY.replace(second=50),
                "dropoff": MONDAY.replace(minute=1, second=10),
            },
            {"trip_duration_minutes": 1, "average_speed_mph": 300.0},
        ),
        (
            {"dropoff": MONDAY.replace(second=55)},
            {"trip_duration_minutes": 0, "average_speed_mph": None},
        ),
        ({"fare": 0.0}, {"tip_pct_of_fare": None}),
        ({"fare": 0.01, "tip": 50.0}, {"tip_pct_of_fare": 500_000.0}),
        (
            {"origin": 999, "target": 132},
            {"is_airport_trip": True, "pickup_borough": None},
        ),
        ({"origin": None, "target": 1}, {"is_airport_trip": False}),
        (
            {"rate": None, "payment": None},
            {"rate_code_label": None, "is_cash_tip_unobservable": False},
        ),
        ({"payment": 2}, {"is_cash_tip_unobservable": True}),
        (
            {"payment": 9},
            {"is_cash_tip_unobservable": False, "payment_type_label": None},
        ),
    ],
)
def test_enrichment_adds_labels_and_measures(spark, changes, expected):
    (trip,) = enriched(spark, make_record(**changes)).collect()
    assert {name: trip[name] for name in expected} == expected


def test_tip_rate_is_mean_of_ratios_excluding_cash_trips(spark):
    trips = [
        make_record(vendor=1, payment=0, fare=10.0, tip=5.0),
        make_record(vendor=2, payment=0, fare=90.0, tip=0.0),
    ]
    fact_df = enrichment.trip_fact(
        enriched(spark, *trips, make_record(vendor=6, payment=2))
    )
    tip_rates_df = marts.tip_rate_by_time(fact_df)
    columns = (
        "day_of_week",
        "trip_count",
        "avg_tip_pct",
        "cc_trip_count",
        "cc_avg_tip_pct",
    )
    assert values(tip_rates_df, *columns) == [("Monday", 2, 25, 0, None)]


def test_date_dimension_covers_period_with_exclusive_end(spark):
    dates_df = dimensions.dim_date(spark, Period(date(2026, 1, 3), date(2026, 1, 6)))
    assert values(dates_df, *dates_df.columns) == [
        (date(2026, 1, 3), 2026, 1, 3, 6, "Saturday", 1, True),
        (date(2026, 1, 4), 2026, 1, 4, 0, "Sunday", 1, True),
        (date(2026, 1, 5), 2026, 1, 5, 1, "Monday", 2, False),
    ]
    assert dimensions.date_spine(
        spark, Period(date(2026, 1, 3), date(2026, 1, 3))
    ).isEmpty()
