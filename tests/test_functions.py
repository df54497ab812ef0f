"""Tests for rounding, wall-clock arithmetic, key generation and SQL predicates."""

import hashlib
import math
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import ArithmeticException

from meterhouse.functions import amounts, clock, conditions, keys
from meterhouse.settings import Period, SuspectBounds


def evaluate(spark, schema, rows, *expressions):
    results = spark.createDataFrame(rows, schema).select(*expressions).collect()
    return [tuple(row) if len(expressions) > 1 else row[0] for row in results]


def exact_mean_expr(column):
    hundredths = amounts.to_hundredths_sql(column)
    return amounts.exact_mean(f"sum({hundredths})", f"count({hundredths})")


def test_to_amount_rounds_scaled_double_half_up(spark):
    rng = random.Random(0)
    midpoints = [
        (rng.randrange(-(10**9), 10**9) + 0.5) / 100 for _ in range(2000)
    ] + [0.005, -0.005, 1.005, 2.675]
    numbers = [
        math.nextafter(midpoint, target)
        for midpoint in midpoints
        for target in (-math.inf, midpoint, math.inf)
    ]
    expected = [
        Decimal(number * 100).quantize(1, ROUND_HALF_UP) / 100 for number in numbers
    ]
    assert (
        evaluate(
            spark, "x double", [(number,) for number in numbers], amounts.to_amount("x")
        )
        == expected
    )


def test_nan_and_null_become_null(spark):
    assert evaluate(
        spark, "x double", [(math.nan,), (None,)], amounts.to_amount("x")
    ) == [None, None]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("number", [1e8, -1e30, math.inf])
def test_to_amount_raises_on_overflow(spark, number, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(
        (ArithmeticException, Py4JJavaError), match="overflow|OUT_OF_RANGE"
    ):
        evaluate(session, "x double", [(number,)], amounts.to_amount("x"))


@pytest.mark.parametrize(
    ("numbers", "mean", "total"),
    [
        ([1.00, 1.01], "1.01", "2.01"),
        ([-1.00, -1.01], "-1.01", "-2.01"),
        ([0.01, None, math.nan], "0.01", "0.01"),
        ([100.0] + [0.0] * 20_000, "0.00", "100.00"),
        ([0.1] * 3, "0.10", "0.30"),
    ],
)
def test_means_and_totals_are_exact(spark, numbers, mean, total):
    rows = [(number,) for number in numbers]
    actual = evaluate(spark, "x double", rows, exact_mean_expr("x"), amounts.total("x"))
    assert actual == [(Decimal(mean), Decimal(total))]


def test_aggregates_handle_all_null_input(spark):
    aggregates = exact_mean_expr("x"), amounts.total("x"), amounts.total_or_zero("x")
    assert evaluate(spark, "x double", [(None,)], *aggregates) == [(None, None, 0)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_clock_arithmetic_ignores_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    rng = random.Random(0)
    base_times = [
        datetime(2026, 3, 8),
        datetime(2026, 4, 5),
        datetime(2025, 12, 28, 22),
        datetime(1969, 12, 31, 22),
    ]
    starts = [
        rng.choice(base_times) + timedelta(seconds=rng.uniform(0, 14_400))
        for _ in range(500)
    ]
    trips = [
        (start, start + timedelta(seconds=rng.uniform(0, 7200))) for start in starts
    ]

    def compute_expected(start, end):
        minutes = (
            end.replace(second=0, microsecond=0)
            - start.replace(second=0, microsecond=0)
        ) // clock.MINUTE
        hour = start.replace(minute=0, second=0, microsecond=0)
        year, week, weekday = start.isocalendar()
        return (
            minutes,
            (end - start).total_seconds(),
            hour,
            weekday % 7,
            f"{start:%A}",
            weekday > 5,
            year,
            week,
        )

    extractors = (
        clock.hour_start,
        clock.weekday_number,
        clock.weekday_name,
        clock.is_weekend,
        clock.iso_year,
    )
    expressions = [clock.minutes_crossed("a", "b"), clock.elapsed_seconds("a", "b")]
    expressions += [extract("a") for extract in (*extractors, clock.iso_week)]
    assert evaluate(
        session, "a timestamp_ntz, b timestamp_ntz", trips, *expressions
    ) == [compute_expected(*t) for t in trips]


def test_keys_distinguish_null_positions(spark):
    rows = [(None, 5), (5, None), (None, None), (5, 5), (55, None)]
    actual = evaluate(
        spark, "a long, b long", rows, keys.surrogate_key("ab"), keys.key_hash("ab")
    )
    assert [len(set(column)) for column in zip(*actual)] == [len(rows), len(rows)]
    assert actual[3][0] == hashlib.md5(b"5-5").hexdigest()


def test_literals_round_trip_through_sql(spark):
    inputs = [
        "it's",
        "back\\slash",
        "",
        "two\nlines",
        -3,
        1e-7,
        datetime(2026, 3, 8, 2, 30, 0, 1),
    ]
    assert (
        list(spark.range(1).selectExpr(*map(conditions.literal, inputs)).first())
        == inputs
    )


@pytest.mark.parametrize(
    ("condition", "kept"),
    [
        (conditions.is_outside("x", 1, 3), [0, 4]),
        (conditions.is_outside("x", 1, 3, strictly=True), [0, 1, 3, 4]),
        (f"not {conditions.is_in('x', [0, 1, 2])}", [3, 4]),
        (f"not {conditions.is_in('x', [])}", [0, 1, 2, 3, 4]),
        (f"not {conditions.holds('x > 0')}", [0, None]),
        (conditions.exceeds_share("x", "20", 0.15), [4]),
    ],
)
def test_conditions_select_expected_rows(spark, condition, kept):
    df = spark.sql("select explode(array(0, 1, 2, 3, 4, null)) as x")
    assert [row.x for row in df.filter(condition).collect()] == kept


def test_settings_reject_invalid_ranges():
    with pytest.raises(ValueError, match="before its start"):
        Period(date(2026, 2, 1), date(2026, 1, 1))
    with pytest.raises(ValueError, match="fare_amount_usd"):
        SuspectBounds(min_fare=10, max_fare=5)
    with pytest.raises(ValueError, match="trip_distance_miles"):
        SuspectBounds(max_distance=math.nan)
