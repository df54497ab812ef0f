"""Queries that train and apply models on a folder of input tables.

The trip models are trained on records picked up before a cutoff and applied to later ones, so their results double
as a holdout evaluation. Each model is saved and reloaded before use. Without training records the result is empty.
Given a warehouse ``location``, each model is saved to a new folder under its ``models``, and the path is logged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, timedelta
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from meterhouse import tables
from meterhouse.columns import TRIP_KEY
from meterhouse.functions.amounts import to_amount
from meterhouse.functions.conditions import literal
from meterhouse.models import anomalies, tariff, trip_models, zone_models
from meterhouse.operators.combining import union_with_label
from meterhouse.operators.enrichment import join_dropoff_zone, join_pickup_zone
from meterhouse.operators.populations import get_distinct_rides, plausible_records
from meterhouse.operators.staging import rename_trips, stage_zones
from meterhouse.settings import CASH_PAYMENT, REPORTING_PERIOD, Period
from meterhouse.sources.dataset import Dataset
from meterhouse.sources.files import as_glob
from meterhouse.sources.scratch import create_scratch_folder
from meterhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRAINING_CUTOFF = date(2026, 3, 1)


def fit_fare_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each month's effective tariff per trip, mile and minute from metered fares."""
    return tariff.fit_monthly_tariff(
        trip_models.with_duration(plausible_records(Dataset(spark, folder).trips()))
    )


def predict_trip_duration(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Return the actual and predicted duration of every record picked up on or after ``cutoff``."""
    records = trip_models.with_duration(
        _load_trips_with_zones(Dataset(spark, folder), plausible_records)
    )
    model = trip_models.train_duration_model(records.filter(_pickup_before(cutoff)))
    holdout_df = records.filter(~_pickup_before(cutoff))
    scored = _save_reload_and_apply(
        model, location, trip_models.predict_duration, holdout_df, "predicted_seconds"
    )
    return scored.select(*TRIP_KEY, "actual_seconds", "predicted_seconds")


def predict_zero_tip(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the zero-tip probability of card records from ``cutoff`` on, as a baseline for the zero-tip check."""
    card_trips = trip_models.card_records(
        _load_trips_with_zones(Dataset(spark, folder), plausible_records)
    )
    model = trip_models.train_zero_tip_model(card_trips.filter(_pickup_before(cutoff)))
    holdout_df = card_trips.filter(~_pickup_before(cutoff))
    scored = _save_reload_and_apply(
        model,
        location,
        trip_models.predict_zero_tip,
        holdout_df,
        "zero_tip_probability",
    )
    return scored.select(
        *TRIP_KEY, expr("tip_amount_usd = 0 as is_zero_tip"), "zero_tip_probability"
    )


def estimate_cash_tips(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Estimate tips for all ``cash`` records, and for a ``holdout`` of card records to validate the estimates."""
    records = _load_trips_with_zones(Dataset(spark, folder), plausible_records)
    card_trips = trip_models.card_records(records)
    model = trip_models.train_tip_model(card_trips.filter(_pickup_before(cutoff)))
    cash_trips = records.filter(col("payment_type") == CASH_PAYMENT)
    scoring_df = union_with_label(
        "population",
        {"holdout": card_trips.filter(~_pickup_before(cutoff)), "cash": cash_trips},
    )
    scored = _save_reload_and_apply(
        model, location, trip_models.estimate_tips, scoring_df, "estimated_tip_usd"
    )
    recorded_tip = when(col("population") == "holdout", to_amount("tip_amount_usd"))
    return scored.select(
        "population",
        *TRIP_KEY,
        recorded_tip.alias("recorded_tip_usd"),
        "estimated_tip_usd",
    )


def forecast_zone_demand(
    spark: SparkSession, folder: str, horizon_days: int = 7
) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for the last ``horizon_days`` of the reporting period."""
    history = Period(
        REPORTING_PERIOD.start, REPORTING_PERIOD.end - timedelta(days=horizon_days)
    )
    return zone_models.forecast_demand(
        get_distinct_rides(Dataset(spark, folder).trips()), history, horizon_days
    )


def cluster_zones_by_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup distribution."""
    return zone_models.cluster_by_hourly_profile(
        get_distinct_rides(Dataset(spark, folder).trips())
    )


def score_trip_anomalies(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    min_peers: int = anomalies.MIN_PEERS,
) -> DataFrame:
    """Score every record by how far its distance, duration and fare deviate from those of similar trips."""
    dataset = Dataset(spark, folder)
    baselines = anomalies.fit_peer_baselines(
        _load_trips_with_zones(dataset, plausible_records), min_peers
    )
    stored_baselines = Warehouse(spark, location).store(tables.TRIP_NORMS, baselines)
    return anomalies.score_records(
        _load_trips_with_zones(dataset, rename_trips), stored_baselines
    )


def _load_trips_with_zones(
    dataset: Dataset, prepare_trips: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    zones = stage_zones(dataset.zones())
    return join_dropoff_zone(
        join_pickup_zone(prepare_trips(dataset.trips()), zones), zones
    )


def _pickup_before(cutoff: date) -> Column:
    return expr(f"pickup_datetime < {literal(cutoff)}")


def _save_reload_and_apply(
    model: PipelineModel | None,
    location: str | None,
    predict: Callable[[PipelineModel, DataFrame], DataFrame],
    records: DataFrame,
    output_col: str,
) -> DataFrame:
    if model is None:
        return records.limit(0).withColumn(output_col, lit(None).cast("double"))
    model_path = f"{location or create_scratch_folder(records.sparkSession, 'warehouse')}/models/{output_col}/{uuid4().hex}"
    model.save(model_path)
    log.info("the model for %s is stored in %s", output_col, model_path)
    return predict(PipelineModel.load(as_glob(model_path)), records)
