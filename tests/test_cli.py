"""End-to-end tests for the CLI commands, using vendor files and CSV lookups."""

import csv
import shlex

import pytest

from meterhouse import tables
from meterhouse.cli import main
from meterhouse.plans.live_fact import LiveFact
from meterhouse.sources.schemas import TRIP_FILE
from meterhouse.sources.warehouse import Warehouse
from tests.records import (
    MONDAY,
    PAYMENT_TYPES,
    RATE_CODES,
    ZONES,
    to_arrow_table,
    make_record_on_day,
    make_record,
    values,
    write_parquet_file,
    write_tables,
)

LOOKUP_ARGS = (
    "--zones @/zones.csv --payment-types @/payments.csv --rate-codes @/rates.csv"
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path``, checks the exit status and returns stdout."""
    for name, rows in {
        "zones": ZONES,
        "payments": PAYMENT_TYPES,
        "rates": RATE_CODES,
    }.items():
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                [[f"column {i}" for i in range(len(rows[0]))], *rows]
            )

    def run_command(command, status=0):
        assert (
            main([arg.replace("@", str(tmp_path)) for arg in shlex.split(command)])
            == status
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def land(tmp_path):
    return lambda name, *records: write_parquet_file(
        tmp_path / "landing" / f"{name}.parquet", to_arrow_table(records, TRIP_FILE)
    )


def test_build_export_and_serve(spark, tmp_path, run, land):
    land("01", make_record(), make_record_on_day(6, fare=60.0))
    land("02", make_record(total=30.0))
    assert "published" in run(
        f"build --landing @/landing {LOOKUP_ARGS} --warehouse @/w --max-fare 50 --keep"
    )
    assert "trips_by_time" in run("export --warehouse @/w --snapshots @/snapshots")
    run(
        "mart trips_by_time --warehouse @/elsewhere --snapshots @/snapshots --output @/served"
    )
    assert values(spark.read.parquet(f"{tmp_path}/served"), "total_revenue_usd") == [30]
    assert "Old Market" in run(
        "sql --warehouse @/w 'select pickup_zone_name from marts_trip_fact'"
    )
    assert "Old Market" in run(
        "panel top_zones --warehouse @/w --borough Centre --metric trips --count 5"
    )
    assert "Old Market" not in run(
        "panel top_zones --warehouse @/elsewhere --snapshots @/snapshots --borough North"
    )
    with pytest.raises(SystemExit, match="takes no borough"):
        run("panel payment_share --warehouse @/w --borough North")


def test_blocked_build_fails_and_stores_findings_in_draft(run, land):
    land("01", make_record(vendor=5))
    run(
        f"build --landing @/landing {LOOKUP_ARGS} --warehouse @/w --keep deduped",
        status=1,
    )
    assert "accepted_values" in run(
        "sql --warehouse @/w --draft 'select * from quality_findings'"
    )
    assert (
        "error"
        in run(
            "gate --landing @/landing --zones @/zones.csv --warehouse @/w"
        ).splitlines()[3]
    )


def test_update_withdraw_backfill_and_compact(spark, tmp_path, run, land):
    def read_totals():
        return values(
            LiveFact(Warehouse(spark, f"{tmp_path}/w")).read(), "total_amount_usd"
        )

    for name, total in (("01", 24.0), ("02", 30.0)):
        land(name, make_record(total=total))
        assert "rewritten: 1" in run(
            f"update --landing @/landing {LOOKUP_ARGS} --warehouse @/w"
        )
        assert read_totals() == [total]
    (tmp_path / "landing" / "01.parquet").write_text(
        "made-up damage: a loaded file must not be opened again"
    )
    assert "rewritten: 0" in run(
        f"update --landing @/landing {LOOKUP_ARGS} --warehouse @/w"
    )
    run(f"withdraw 02.parquet {LOOKUP_ARGS} --warehouse @/w")
    land("old", make_record(MONDAY.replace(year=2025), total=9.0))
    run(
        f"backfill --landing @/landing --pattern old.* {LOOKUP_ARGS} --warehouse @/w --period 2025-01-01 2025-02-01"
    )
    assert read_totals() == [9, 24]
    assert "33.00" in run(
        "mart revenue_by_pickup_zone --warehouse @/w --snapshots @/none"
    )
    run("compact intermediate.cleansed --warehouse @/w")
    assert (
        run("superseded --warehouse @/w --keep-versions 1").count(
            "/intermediate/cleansed/"
        )
        == 3
    )


def test_extend_relabel_compare_and_serve_all_panels(spark, tmp_path, run, land):
    land("01", make_record(), make_record(MONDAY.replace(month=4), vendor=5))
    run(
        f"build --landing @/landing {LOOKUP_ARGS} --warehouse @/w --by-day --accept-errors --max-fare 50"
    )
    assert "rewritten: 1" in run("extend 2026-05-01 --warehouse @/w")
    (tmp_path / "edition.csv").write_text(
        'id,borough,name,service\r\n4,Centre,"New Market",Core Area\r\nx,y\r\n'
    )
    assert "malformed" in run("relabel @/edition.csv --warehouse @/w")
    run("compare 2 --warehouse @/w --output @/changes")
    assert values(
        spark.read.parquet(f"{tmp_path}/changes"), "old_value", "new_value"
    ) == [("Old Market", "New Market")]
    run("dashboard --warehouse @/w --grain hour --population card --output @/page")
    volume_df = spark.read.parquet(f"{tmp_path}/page").filter(
        "panel = 'trip_volume_by_grain'"
    )
    assert values(volume_df, "text_value", "number_value") == [
        ("10", None),
        ("hour", None),
        (None, 2),
    ]


def test_update_quarantines_invalid_file_until_errors_are_accepted(
    spark, tmp_path, run, land
):
    land("good", make_record())
    land("faulty", make_record(vendor=5), make_record(vendor=2))
    update_command = f"update --landing @/landing {LOOKUP_ARGS} --warehouse @/w"
    run(update_command, status=1)
    assert values(
        Warehouse(spark, f"{tmp_path}/w").read(tables.HELD_FILES), "source_filename"
    ) == ["faulty.parquet"]
    assert values(LiveFact(Warehouse(spark, f"{tmp_path}/w")).read(), "vendor_id") == [
        1
    ]
    run(f"{update_command} --accept-errors")
    assert values(LiveFact(Warehouse(spark, f"{tmp_path}/w")).read(), "vendor_id") == [
        1,
        2,
        5,
    ]


@pytest.mark.parametrize(
    ("arguments", "table"),
    [
        ("zone_revenue --zones @/zones.csv", tables.ZONE_REVENUE),
        ("zero_tip_alerts", tables.ZERO_TIP_ALERTS),
        ("match_resends --resend-inbox @/landing", tables.RESEND_PAIRS),
    ],
)
def test_stream_processes_available_files_and_stops(
    spark, tmp_path, run, land, arguments, table
):
    land("01", make_record())
    run(f"stream {arguments} --inbox @/landing --warehouse @/w")
    assert Warehouse(spark, f"{tmp_path}/w").read(table).count() == 1


def test_queries_are_listed_and_run_by_name(run, folders):
    assert "check_zero_tip_rate" in run("list")
    assert "total_cc_trips" in run(
        f"query check_zero_tip_rate --input {folders['odd']}"
    )
    run(f"query dim_zone --input {folders['odd']} --warehouse @/w")
    assert "Old Market" in run(
        "sql --warehouse @/w 'select zone_name from marts_dim_zone'"
    )


@pytest.mark.parametrize(
    ("vendor", "status", "verdict"), [(1, 0, "pass"), (5, 1, "error")]
)
def test_report_stores_verdict_and_sets_exit_status(
    spark, tmp_path, run, vendor, status, verdict
):
    command = f"query source_quality_report --input {write_tables(tmp_path / 'inputs', [make_record(vendor=vendor)])}"
    run(command, status)
    run(f"{command} --warehouse @/w", status)
    assert Warehouse(spark, f"{tmp_path}/w").notes["verdict"] == verdict


def test_build_fails_when_no_files_match_pattern(run):
    with pytest.raises(SystemExit, match="no file"):
        run(f"build --landing @/landing {LOOKUP_ARGS} --warehouse @/w")
