"""Generate input tables with ties, nulls, boundary values and skew. All rows and malformed text are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from meterhouse.columns import RAW_MONEY_COLUMNS
from tests.records import (
    PAYMENT_TYPES,
    RATE_CODES,
    ZONES,
    amend_record,
    make_record,
    write_tables,
)

EDGE_CASE_ZONES = [
    *ZONES,
    (0, None, "", None),
    (5, "centre", 'The "Loop", East ', "airports"),
    (6, "Céntre", "two\nlines", "Airports"),
    (7, "\U0001d402entre", "x" * 3000, "Core Area"),
    (8, "Ｃentre", "Unused", "Core Area"),
]

ZONE_LINES = [
    '"LocationID","Borough","Zone","service_zone"',
    '4,"Centre","Old Market","Core Area"',
    '"56","North","Twin Park, West","Outer Area"',
    '056,North,"The ""Twin"" Park",Outer Area',
    '57,"North","Twin Park ","Outer Area"',
    "264,N/A,,N/A",
    '0,"","",""',
    '999,"Süd","Neu","Outer Area"',
    '999,"too","few"',
    '5,"one","too","many",""',
    '6,stray"quote,a,b',
    '7,"text"after,a,b',
    ' 8,"a","b","c"',
    ',"a","b","c"',
    '١٢,"a","b","c"',
    '1234567890123456789,"a","b","c"',
    "",
    None,
    "132",
]

REGULAR_FILES = [f"landing/trips_2026-0{month}.parquet" for month in (1, 2, 3)] + [
    "landing/trips_2026-03 é+%20[x].parquet",
    "landing/Trips_2026-02.parquet",
    "landing/trips_2026-old/02.parquet",
]
LATE_FILES = [
    "landing/trips_2026-02.parquet.bak",
    "landing/trips_2026-04-07_resend.parquet",
    "landing/trips_2026-04-21_resend.parquet",
    "landing/trips_2026-05-Ａ.parquet",
    "landing/trips_2026-05-\U0001f695.parquet",
]

# Both period boundaries, a month boundary, a time in New York's DST gap, and a typical morning.
_BASE_TIMESTAMPS = [
    datetime(2026, 1, 1),
    datetime(2026, 4, 1),
    datetime(2026, 2, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 1, 13, 9),
]
_OFFSET_SECONDS = [
    -7200,
    -3600,
    -1800,
    -900,
    -60,
    -0.000001,
    0,
    0,
    0.5,
    1,
    1.000001,
    2,
    50,
    900,
    1800,
    3600,
    3601,
]
_DURATION_SECONDS = [
    -60,
    0,
    0.3,
    20,
    59.999999,
    60,
    61,
    600,
    900,
    900.9,
    1800,
    1800,
    3600,
    10_800,
    3 * 86_400,
]

_EDGE_CASE_VALUES = {
    "vendor": [None, 5, 7],
    "passengers": [None, None, -1, 0, 8, 9],
    "distance": [
        None,
        math.nan,
        -0.01,
        -0.004,
        -0.0,
        0.095,
        1.005,
        100.0,
        100.004,
        100.01,
        600.0,
    ],
    "rate": [None, 2, 7, 99],
    "flag": [None, "Y", "Y", "Y", "y", "N ", ""],
    "origin": [None, 0, -3, 999, 2**40],
    "target": [None, 0, 999],
    "payment": [None, 3, 4, 5, 6, 9],
    "fare": [
        None,
        math.nan,
        -10.01,
        -10.004,
        -5.0,
        0.0,
        0.004,
        0.01,
        1000.0,
        1000.01,
        6000.0,
    ],
    "tip": [None, math.nan, -1.0, 0.004, 0.125, 1.005],
    "total": [None, math.nan, -24.0, -0.004, 0.0, 24.000000000000004, 99_999_999.99],
    **{
        name: [None, math.nan, -0.5, 0.005, 2.675]
        for name in RAW_MONEY_COLUMNS
        if not name.endswith("_amount")
    },
}


def generate_edge_case_records(
    rng: random.Random, count: int, files: list[str], years_back: int = 0
) -> list[dict]:
    """Generate records near a few timestamps to force key collisions, with edge cases in about 10% of fields."""
    zone_ids = [4, 4, 4, 5, 6, 7, 8, 56, 57, 132, 264]
    records = []
    for _ in range(count):
        base_ts = rng.choice(_BASE_TIMESTAMPS)
        pickup = base_ts.replace(year=base_ts.year - years_back) + timedelta(
            seconds=rng.choice(_OFFSET_SECONDS)
        )
        miles = rng.randint(1, 900) / 100
        base_record = make_record(
            None if rng.random() < 0.02 else pickup,
            dropoff=(
                None
                if rng.random() < 0.02
                else pickup + timedelta(seconds=rng.choice(_DURATION_SECONDS))
            ),
            vendor=rng.choice([1, 2, 2, 2]),
            origin=rng.choice(zone_ids),
            target=rng.choice(zone_ids),
            payment=rng.choice([0, 1, 1, 2]),
            distance=miles,
            fare=3 + 2.5 * miles + rng.randint(0, 3),
            tip=rng.choice([0.0, 1.0, 2.5, 4.0]),
            file=rng.choice(files),
        )
        records.append(_inject_edge_case_values(rng, base_record))
    return records


def generate_resent_records(
    rng: random.Random, originals: list[dict], count: int, files: list[str]
) -> list[dict]:
    """Generate duplicate records of existing trips, some with modified non-key columns."""
    key_columns = ("vendor", "origin", "target")
    return [
        _inject_edge_case_values(
            rng,
            amend_record(rng.choice(originals), file=rng.choice(files)),
            key_columns,
        )
        for _ in range(count)
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write skewed input tables in which one hot trip key accounts for a third of the regular records."""
    rng = random.Random(seed)
    hot_key_record = make_record(datetime(2026, 1, 13, 9), vendor=2)
    trips = generate_edge_case_records(rng, 2400, REGULAR_FILES)
    late = generate_edge_case_records(rng, 200, LATE_FILES) + generate_resent_records(
        rng, trips, 500, LATE_FILES
    )
    late += generate_resent_records(rng, [hot_key_record], 5, LATE_FILES)
    trips += generate_resent_records(
        rng, trips, 600, REGULAR_FILES
    ) + generate_resent_records(rng, [hot_key_record], 1500, REGULAR_FILES)
    archive = [
        amend_record(
            record,
            passengers=rng.choice([None, math.nan, 0.5, 1.0, 1.5, 2.5, 8.5, 8.6]),
            rate=1.0,
        )
        for record in generate_edge_case_records(
            rng, 400, ["landing/trips_2025-01.parquet"], years_back=1
        )
    ]
    rng.shuffle(trips)
    payment_types = [*PAYMENT_TYPES[:3], (3, "Cash"), (4, None), (5, "")]
    rate_codes = [*RATE_CODES, (3, ' "Out", of\r\ntown\\ '), (4, "N/A")]
    return write_tables(
        output_dir,
        trips,
        late,
        archive,
        EDGE_CASE_ZONES,
        ZONE_LINES,
        payment_types,
        rate_codes,
    )


def _inject_edge_case_values(
    rng: random.Random, record: dict, excluded_columns: tuple[str, ...] = ()
) -> dict:
    overrides = {
        name: rng.choice(options)
        for name, options in _EDGE_CASE_VALUES.items()
        if rng.random() < 0.1
    }
    return amend_record(
        record,
        **{
            name: value
            for name, value in overrides.items()
            if name not in excluded_columns
        },
    )
