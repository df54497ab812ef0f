"""Validate models against exact solutions and holdout data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from meterhouse.models import queries
from meterhouse.sources.files import as_glob
from tests.comparison import run_duckdb_query
from tests.records import MONDAY, amend_record, make_record, values, write_tables

MARCH = datetime(2026, 3, 2, 10)
VALID_DURATION_FILTER = "seconds between 60 and 10800"
VALID_CARD_TIP_FILTER = (
    "payment_type = 1 and tip_amount_usd >= 0 and not isnan(tip_amount_usd)"
)
EARLIER = "pickup_datetime < '2026-03-01'"
LATER = "pickup_datetime >= '2026-03-01'"


def query_scalar(folder, statement):
    return run_duckdb_query(folder, statement)[0][0]


def test_fare_model_matches_least_squares_fit(spark, folder):
    monthly_data = run_duckdb_query(
        folder,
        f"""select date_trunc('month', pickup_datetime)::date, list([1, trip_distance_miles, seconds / 60]),
            list(fare_amount_usd)
        from plausible where rate_code_id = 1 and {VALID_DURATION_FILTER} group by all""",
    )
    fits = sorted(queries.fit_fare_model(spark, folder).collect())
    for fit, (month, features, fares) in zip(fits, sorted(monthly_data), strict=True):
        coefficients, (squared_error,), *_ = np.linalg.lstsq(features, fares)
        assert fit[:2] == (month, len(fares))
        assert fit[2:] == pytest.approx(
            (*coefficients, (squared_error / len(fares)) ** 0.5), rel=1e-7
        )


def test_fare_model_fits_exact_fares_and_returns_nulls_when_rank_deficient(
    spark, tmp_path
):
    def make_metered_trip(month, miles, minutes):
        pickup = MONDAY.replace(month=month)
        dropoff = pickup + timedelta(minutes=minutes)
        return make_record(
            pickup,
            dropoff=dropoff,
            distance=miles,
            fare=3 + 2.5 * miles + 0.7 * minutes,
        )

    exact_trips = [
        make_metered_trip(1, miles, minutes)
        for miles, minutes in ((1.1, 9), (20.3, 5), (3.7, 40), (60.9, 170))
    ]
    collinear_trips = [
        make_metered_trip(2, minutes * 0.25, minutes) for minutes in (3, 7, 11, 40)
    ]
    folder = write_tables(
        tmp_path,
        [
            *exact_trips,
            *collinear_trips,
            make_metered_trip(3, 1.0, 5),
            make_metered_trip(3, 2.0, 4),
        ],
    )
    january, february, march = sorted(queries.fit_fare_model(spark, folder).collect())
    assert january[2:] == pytest.approx((3, 2.5, 0.7, 0), abs=1e-10)
    assert february[2:] == march[2:] == (None,) * 4


def test_duration_model_beats_median_baseline(spark, folders):
    folder = folders["sample"]
    predictions = queries.predict_trip_duration(spark, folder).toPandas()
    median = query_scalar(
        folder,
        f"select median(seconds) from plausible where {VALID_DURATION_FILTER} and {EARLIER}",
    )
    mae = (predictions.predicted_seconds - predictions.actual_seconds).abs().mean()
    assert mae <= 0.6 * (median - predictions.actual_seconds).abs().mean()


def test_zero_tip_model_meets_auc_threshold_and_is_calibrated(spark, folders):
    predictions = queries.predict_zero_tip(spark, folders["sample"]).toPandas()
    untipped_count = predictions.is_zero_tip.sum()
    tipped_count = (~predictions.is_zero_tip).sum()
    auc = (
        predictions.zero_tip_probability.rank()[predictions.is_zero_tip].mean()
        - (untipped_count + 1) / 2
    ) / tipped_count
    assert auc >= 0.68
    assert predictions.zero_tip_probability.mean() == pytest.approx(
        predictions.is_zero_tip.mean(), abs=0.04
    )


def test_tip_estimates_match_holdout_total_and_beat_mean_baseline(spark, folders):
    folder = folders["sample"]
    estimates = queries.estimate_cash_tips(spark, folder).toPandas()
    assert estimates[estimates.population == "cash"].recorded_tip_usd.isna().all()
    holdout = estimates[estimates.population == "holdout"].astype(
        {"recorded_tip_usd": float}
    )
    mean = query_scalar(
        folder,
        f"select avg(tip_amount_usd) from plausible where {VALID_CARD_TIP_FILTER} and {EARLIER}",
    )
    assert holdout.estimated_tip_usd.sum() == pytest.approx(
        holdout.recorded_tip_usd.sum(), rel=0.15
    )
    mae = (holdout.estimated_tip_usd - holdout.recorded_tip_usd).abs().mean()
    assert mae <= 0.85 * (mean - holdout.recorded_tip_usd).abs().mean()


@pytest.mark.parametrize(
    ("query", "scored", "low", "high"),
    [
        (
            queries.predict_trip_duration,
            f"{VALID_DURATION_FILTER} and {LATER}",
            60,
            10_800,
        ),
        (queries.predict_zero_tip, f"{VALID_CARD_TIP_FILTER} and {LATER}", 0, 1),
        (
            queries.estimate_cash_tips,
            f"{VALID_CARD_TIP_FILTER} and {LATER} or payment_type = 2",
            0,
            4000,
        ),
    ],
)
def test_edge_case_records_all_get_predictions_within_bounds(
    spark, folders, query, scored, low, high
):
    predictions = [row[-1] for row in query(spark, folders["odd"]).collect()]
    assert len(predictions) == query_scalar(
        folders["odd"], f"select count(*) from plausible where {scored}"
    )
    assert all(low <= prediction <= high for prediction in predictions)


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (
            queries.predict_trip_duration,
            {"dropoff": MARCH + timedelta(hours=2), "fare": 90.0, "tip": 0.0},
        ),
        (queries.predict_zero_tip, {"tip": 0.0, "total": 20.0}),
        (queries.estimate_cash_tips, {"tip": 0.0, "total": 20.0, "payment": 2}),
    ],
)
def test_model_trains_on_single_record_without_target_leakage(
    spark, tmp_path, query, outcome
):
    unseen = make_record(MARCH, vendor=None, origin=999, rate=7)
    first, second = query(
        spark,
        write_tables(
            tmp_path, [make_record(), unseen, amend_record(unseen, **outcome)]
        ),
    ).collect()
    assert first[-1] == second[-1] >= 0


def test_model_can_be_saved_and_reloaded(spark, tmp_path, location):
    queries.predict_trip_duration(
        spark, write_tables(tmp_path / "inputs", [make_record()]), location
    )
    (model_dir,) = Path(location, "models", "predicted_seconds").iterdir()
    assert PipelineModel.load(as_glob(str(model_dir))).stages[
        -1
    ].intercept == pytest.approx(np.log(1800))


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 0.95), ("sf0.1", 0.5)])
def test_forecast_beats_zone_mean_baseline(spark, data_dir, scale, allowed):
    folder = str(data_dir / scale)
    history_sql = "select pickup_location_id, count(*) from rides where pickup_datetime < '2026-03-25' group by all"
    zone_means = {
        zone: ride_count / (83 * 24)
        for zone, ride_count in run_duckdb_query(folder, history_sql)
    }
    forecast = queries.forecast_zone_demand(spark, folder).toPandas()
    mse = ((forecast.forecast_trips - forecast.actual_trips) ** 2).mean()
    assert (
        mse
        <= allowed
        * (
            (forecast.pickup_location_id.map(zone_means) - forecast.actual_trips) ** 2
        ).mean()
    )


def test_forecast_covers_known_zones_without_leaking_future_data(spark, tmp_path):
    history = [make_record(), make_record(MARCH, origin=5), make_record(origin=None)]
    last_week = datetime(2026, 3, 30, 10)
    holdout = [
        make_record(last_week),
        make_record(last_week),
        make_record(last_week, vendor=None),
        make_record(last_week, origin=6),
    ]
    history_only_df = queries.forecast_zone_demand(
        spark, write_tables(tmp_path / "blind", history)
    )
    full_df = queries.forecast_zone_demand(
        spark, write_tables(tmp_path / "full", history + holdout)
    )
    columns = "pickup_location_id", "hour_start", "forecast_trips"
    assert values(history_only_df, *columns) == values(full_df, *columns)
    assert values(full_df, "pickup_location_id") == [4] * 168 + [5] * 168
    assert values(full_df.where("actual_trips > 0"), "hour_start", "actual_trips") == [
        (last_week, 2)
    ]


def test_zones_are_assigned_to_nearest_centroid(spark, folder):
    pickups_sql = "select pickup_location_id, list(hour(pickup_datetime)) from rides where pickup_location_id is not null"
    zones = sorted(
        run_duckdb_query(folder, f"{pickups_sql} group by all having count(*) >= 20")
    )
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, hours in zones]
    )
    clusters_df = queries.cluster_zones_by_hourly_profile(spark, folder)
    ids, counts, labels, distances = map(
        np.array, zip(*values(clusters_df, *clusters_df.columns))
    )
    assert list(zip(ids, counts)) == [(zone, len(hours)) for zone, hours in zones]
    assert sorted(set(labels)) == sorted(
        ids[labels == label].min() for label in set(labels)
    )
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in set(labels)]
    )
    assert len(centroids) == 4
    assert distances == pytest.approx(
        np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1), abs=1e-9
    )
    assert (distances**2).sum() <= 0.85 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_cluster_count_is_limited_by_distinct_profiles(spark, tmp_path):
    hours = {1: 8, 2: 8, 3: 22}
    trips = [
        make_record(MONDAY.replace(hour=hours[zone], minute=minute), origin=zone)
        for zone in hours
        for minute in range(20)
    ]
    clusters_df = queries.cluster_zones_by_hourly_profile(
        spark, write_tables(tmp_path, trips)
    )
    assert values(
        clusters_df, "pickup_location_id", "cluster_id", "centre_distance"
    ) == [(1, 1, 0), (2, 1, 0), (3, 3, 0)]


def test_flags_meter_faults_within_fixed_bounds(spark, tmp_path):
    rng = random.Random(0)

    def make_trip(dropoff_zone, miles, **overrides):
        miles *= rng.uniform(0.8, 1.2)
        minutes = miles * rng.uniform(4, 6)
        record = make_record(
            dropoff=MONDAY + timedelta(minutes=minutes),
            target=dropoff_zone,
            distance=miles,
            fare=3 + 4 * miles,
        )
        return amend_record(record, **overrides)

    # These faults are synthetic.
    faults = {
        "fare_too_high": make_trip(56, 1, fare=70.0),
        "fare_too_low": make_trip(132, 15, fare=6.0),
        "distance_too_high": make_trip(56, 15),
        "duration_too_high": make_trip(56, 1, dropoff=MONDAY + timedelta(hours=3)),
    }
    trips = [make_trip(*route) for route in ((56, 1), (132, 15)) for _ in range(300)]
    trips += [
        amend_record(faulty_trip, file=name) for name, faulty_trip in faults.items()
    ]
    anomalies_df = queries.score_trip_anomalies(
        spark, write_tables(tmp_path, trips)
    ).where("is_anomaly")
    columns = "source_filename", "suspected_fault", "passes_fixed_bounds"
    assert values(anomalies_df, *columns) == sorted(
        (name, name, True) for name in faults
    )


def test_every_record_is_scored_or_marked_unscored(spark, folder):
    scores = values(
        queries.score_trip_anomalies(spark, folder), "is_judged", "anomaly_score"
    )
    assert len(scores) == query_scalar(folder, "select count(*) from trip_records")
    assert all(
        score >= 0 if is_scored else score is None for is_scored, score in scores
    )
    non_finite_sql = "select count(*) from trip_records where not isfinite(fare_amount) or not isfinite(trip_distance)"
    assert scores.count((True, np.inf)) == query_scalar(folder, non_finite_sql)


def test_flags_non_finite_values_even_without_peers(spark, tmp_path):
    trips = [
        make_record(file="a"),
        make_record(file="b", fare=np.inf),
        make_record(file="c", distance=np.nan),
    ]
    folder = write_tables(tmp_path, trips)
    columns = ("source_filename", "is_judged", "is_anomaly", "suspected_fault")
    faults = [
        ("b", True, True, "fare_not_finite"),
        ("c", True, True, "distance_not_finite"),
    ]
    assert values(queries.score_trip_anomalies(spark, folder), *columns) == [
        ("a", False, None, None),
        *faults,
    ]
    single_peer_df = queries.score_trip_anomalies(spark, folder, min_peers=1)
    assert values(single_peer_df, *columns) == [("a", True, False, None), *faults]


def test_tip_model_keeps_large_amounts_uncapped_and_ignores_infinite_values(
    spark, tmp_path
):
    training = [
        make_record(fare=10.0, tip=100.0, extra=np.inf),
        make_record(tip=np.inf),
    ]
    folder = write_tables(
        tmp_path,
        [*training, make_record(MARCH, payment=2, fare=10.0, tolls_amount=1990.0)],
    )
    assert values(queries.estimate_cash_tips(spark, folder), "estimated_tip_usd") == [
        pytest.approx(20_000)
    ]
