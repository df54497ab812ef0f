"""Test passing and failing cases for each type of data quality check."""

import pytest

from meterhouse import tables
from meterhouse.operators.staging import stage_trips
from meterhouse.quality import checks, findings, suites
from meterhouse.quality.queries import check_numeric_ranges
from meterhouse.quality.report import run_quality_checks
from meterhouse.sources.warehouse import Warehouse
from tests.records import (
    MONDAY,
    make_record_on_day,
    make_raw_trips,
    make_record,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def relations(spark):
    return {
        "child": spark.sql(
            "select explode(array(1L, 1L, 1L, 2L, 7L, 7L, 9L, null, null)) as code"
        ),
        "parent": spark.sql("select explode(array(1L, 2L, 2L, 3L, null)) as id"),
        "sound": spark.sql("select explode(array(1L, 2L)) as code"),
    }


def make_check_suite(table):
    return [
        suites.not_null(table, "code"),
        findings.UniqueCheck(table, "code"),
        suites.accepted_values(table, "code", [1, 2]),
        suites.in_range(table, "code", 1, 7),
        findings.ForeignKeyCheck(table, "code", "known", "parent", "id"),
    ]


def test_all_checks_run_even_when_some_fail(spark, relations):
    report = run_quality_checks(
        Warehouse(spark),
        relations,
        [*make_check_suite("child"), *make_check_suite("sound")],
    )
    assert not report.passed
    assert values(
        report.findings, "check_name", "bad_value", "row_count", "violations"
    ) == [
        ("accepted_values", "7", 2, 1),
        ("accepted_values", "9", 1, 1),
        ("in_range", None, 1, 1),
        ("known", "7", 2, 2),
        ("known", "9", 1, 1),
        ("not_null", None, 2, 2),
        ("unique", "1", 3, 1),
        ("unique", "7", 2, 1),
    ]
    statuses = values(report.grades(), "table_name", "status")
    assert (
        statuses
        == [("child", "error")] * 4 + [("child", "warn")] + [("sound", "pass")] * 5
    )


def test_report_passes_with_only_warnings(spark, relations):
    report = run_quality_checks(
        Warehouse(spark), relations, [suites.in_range("child", "code", 1, 2)]
    )
    assert report.passed
    assert list(report.violations.values()) == [3]


def test_hash_collisions_are_not_reported_as_duplicates(spark, relations):
    check = findings.UniqueCheck("sound", "code")
    simulated_collisions_df = findings.find_violations(
        {"sound": relations["child"]}, [check]
    )
    assert simulated_collisions_df.count() == 2
    assert findings.confirm_duplicates(
        simulated_collisions_df, relations, [check]
    ).isEmpty()


def test_rejects_duplicate_check_names(spark, relations):
    with pytest.raises(ValueError, match="different names"):
        run_quality_checks(
            Warehouse(spark),
            relations,
            [suites.in_range("child", "code", 1, upper) for upper in (2, 3)],
        )


def test_fact_checks_detect_invalid_rows(spark):
    trips_df = make_raw_trips(
        spark, make_record(dropoff=MONDAY, tip=0.0), make_record(origin=999, total=-1.0)
    )
    relations = {
        tables.TRIP_FACT: stage_trips(trips_df).selectExpr(
            "*", "'same' as trip_surrogate_id"
        ),
        tables.DIM_ZONE: spark.sql("select 4L as location_id"),
    }
    report = run_quality_checks(
        Warehouse(spark), relations, suites.warehouse_checks(tables.TRIP_FACT)
    )
    assert {
        check.name: count for check, count in report.violations.items()
    } == dict.fromkeys(
        [
            "trip_key_unique",
            "fact_zone_known",
            "pickup_before_dropoff",
            "negative_revenue",
            "zero_tip_rate",
        ],
        1,
    )


def test_range_check_supports_exclusive_bounds_and_row_filter(relations):
    df, ranges = relations["child"], {"code": (1, 7)}
    assert values(checks.check_between(df, ranges), "code") == [9]
    assert values(
        checks.check_between(df, ranges, strictly=True, where="code > 1"), "code"
    ) == [7, 7, 9]


def test_reports_fare_that_overflows_staging_type(spark, tmp_path):
    assert values(
        check_numeric_ranges(spark, write_tables(tmp_path, [make_record(fare=1e12)])),
        "bad_value",
    ) == [10**12]


def test_duplicate_parent_keys_do_not_duplicate_orphan_rows(relations):
    assert values(
        checks.check_relationships(relations["child"], {"code": relations["parent"]}),
        "code",
    ) == [7, 7, 9]


def test_negative_revenue_check_skips_exempt_payment_types(spark):
    trips_df = stage_trips(
        make_raw_trips(
            spark,
            *(make_record(total=-1.0, payment=code) for code in (1, 3, 4, 5, 6, None))
        )
    )
    assert values(checks.check_negative_revenue(trips_df), "payment_type") == [1, 5]


@pytest.mark.parametrize(("untipped", "status"), [(3, "pass"), (4, "warn")])
def test_zero_tip_rate_warns_only_above_15_percent(spark, untipped, status):
    trips = [
        make_record_on_day(day, tip=0.0 if day <= untipped else None)
        for day in range(1, 21)
    ]
    fact_df = stage_trips(
        make_raw_trips(spark, *trips, make_record(payment=2, tip=0.0))
    )
    assert tuple(checks.zero_tip_rate(fact_df).first()) == (20, untipped, status)
    assert checks.check_zero_tip_rate(fact_df).isEmpty() == (status == "pass")
