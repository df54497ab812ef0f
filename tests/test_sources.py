"""Test landing zone scans, CSV lookups and scratch storage."""

import os
from unittest.mock import Mock
from urllib.parse import urlsplit

import pyarrow as pa
import pytest

from meterhouse.sources import landing, lookups, schemas
from meterhouse.sources.files import fingerprint
from meterhouse.sources.queries import parse_zone_csv
from meterhouse.sources.scratch import materialize, create_scratch_folder
from meterhouse.sources.warehouse import Warehouse
from meterhouse.tables import REJECTED_ZONE_LINES
from tests.records import to_arrow_table, make_record, values, write_parquet_file

SCANS = [landing.scan_parquet_glob, landing.scan_union_by_name]


@pytest.mark.parametrize("scan", SCANS)
def test_scan_reads_matching_files_and_adds_source_filename(spark, tmp_path, scan):
    root = tmp_path / "drop zone [é]"
    vendor_by_file = {
        "in/trips_01.parquet": 1,
        "in/trips_02 a+b%20ü.parquet": 2,
        "in/trips_03.parquet/part-0.parquet": 3,
        "in/trips_03.parquet/part-1.parquet": 4,
        "in/Trips_04.parquet": 5,
        "in/trips_old/05.parquet": 6,
    }
    for name, vendor in vendor_by_file.items():
        write_parquet_file(
            root / name, to_arrow_table([make_record(vendor=vendor)], schemas.TRIP_FILE)
        )
    assert values(
        scan(spark, str(root), "in/trips_*.parquet"), "vendorid", "filename"
    ) == [
        (1, "in/trips_01.parquet"),
        (2, "in/trips_02 a+b%20ü.parquet"),
        (3, "in/trips_03.parquet"),
        (4, "in/trips_03.parquet"),
    ]


@pytest.mark.parametrize("scan", SCANS)
def test_scan_returns_empty_dataframe_when_no_files_match(spark, tmp_path, scan):
    df = scan(spark, str(tmp_path), "*.parquet")
    assert df.columns == schemas.TRIP_RECORDS.names
    assert df.isEmpty()


def test_union_by_name_handles_schema_drift(spark, tmp_path):
    write_parquet_file(
        tmp_path / "a.parquet",
        pa.table({"VendorID": pa.array([1], pa.int32()), "passenger_count": [2.5]}),
    )
    write_parquet_file(
        tmp_path / "b.parquet",
        pa.table({"note": ["x"], "passenger_count": [3], "Airport_fee": [1.75]}),
    )
    df = landing.scan_union_by_name(spark, f"file://{tmp_path}/", "*.parquet")
    assert values(df, "filename", "vendorid", "passenger_count", "airport_fee") == [
        ("a.parquet", 1, 2, None),
        ("b.parquet", None, 3, 1.75),
    ]


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    def compute_fingerprint():
        return fingerprint(landing.scan_parquet_glob(spark, str(tmp_path), "*.parquet"))

    path = tmp_path / "trips [é] a+b%20.parquet"
    write_parquet_file(path, to_arrow_table([make_record()]))
    original = compute_fingerprint()
    assert compute_fingerprint() == original
    os.utime(path, (0, 0))
    assert compute_fingerprint() != original
    assert fingerprint(spark.range(1)) is None


def test_csv_lookup_preserves_labels(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_text(
        'code,label\n1,N/A\n2," a, ""b""\nç "\n3,\n4,""\n5,NULL\n6,back\\slash\n',
        encoding="utf-8",
    )
    labels = values(
        lookups.scan_csv_lookup(spark, str(path), schemas.RATE_CODES),
        "rate_code_id",
        "rate_code_label",
    )
    assert dict(labels) == {
        1: "N/A",
        2: ' a, "b"\nç ',
        3: None,
        4: None,
        5: "NULL",
        6: "back\\slash",
    }


def test_csv_lookup_fails_on_malformed_record(spark, tmp_path):
    path = tmp_path / "codes.csv"
    # The malformed line is synthetic.
    path.write_text("code,label\none,Card\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        lookups.scan_csv_lookup(spark, str(path), schemas.RATE_CODES).collect()


def test_stages_valid_zone_lines_and_quarantines_rejects_with_raw_text(
    spark, folders, location
):
    parse_zone_csv(spark, folders["odd"], location)
    assert dict(values(spark.table("staging_zones"), "location_id", "zone_name")) == {
        0: None,
        4: "Old Market",
        56: 'The "Twin" Park',
        57: "Twin Park ",
        264: None,
        999: "Neu",
    }
    rejected = dict(
        values(
            Warehouse(spark, location).read(REJECTED_ZONE_LINES), "line_text", "status"
        )
    )
    assert rejected['6,stray"quote,a,b'] == "malformed"
    assert rejected[' 8,"a","b","c"'] == "bad_id"
    assert rejected['"56","North","Twin Park, West","Outer Area"'] == "superseded"


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert urlsplit(file).path.startswith(urlsplit(checkpoint_dir).path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "step")
