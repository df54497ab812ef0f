"""Models that predict a trip's duration, zero-tip probability and tip amount.

All three are linear in a few categorical features. Records are pre-aggregated by feature combination in one pass,
and MLlib fits the weighted aggregates, so training uses every record and its iterations cost the same at any scale.
Feature hashing handles null and unseen categories without a vocabulary.

The functions expect plausible records enriched with pickup and dropoff zone attributes. ``train_*`` returns ``None``
for empty input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, exp, expr, greatest, least, lit

from meterhouse.columns import RAW_CHARGE_COLUMNS, RAW_TO_STAGED, TIME_COLUMNS
from meterhouse.functions.clock import elapsed_seconds, hour_of, is_weekend
from meterhouse.functions.conditions import is_finite
from meterhouse.settings import CARD_PAYMENT
from meterhouse.sources.scratch import materialize

SHORTEST_SECONDS, LONGEST_SECONDS = 60, 10_800

_DURATION_CATEGORIES = (
    "time_slot",
    "pickup_area",
    "dropoff_area",
    "rate",
    "distance_band",
)
_TIP_CATEGORIES = ("time_slot", "pickup_area", "rate", "vendor", "fare_band")
_NUM_HASHED_FEATURES = 1024
_RIDGE_REG_PARAM = 1e-3


def with_duration(records: DataFrame) -> DataFrame:
    """Add ``actual_seconds`` and filter to records with a plausible duration."""
    duration_df = records.withColumn("actual_seconds", elapsed_seconds(*TIME_COLUMNS))
    return duration_df.filter(
        col("actual_seconds").between(SHORTEST_SECONDS, LONGEST_SECONDS)
    )


def card_records(records: DataFrame) -> DataFrame:
    """Filter to card payments with a known, non-negative tip."""
    return records.filter(
        (col("payment_type") == CARD_PAYMENT) & expr("nanvl(tip_amount_usd, null) >= 0")
    )


def train_duration_model(records: DataFrame) -> PipelineModel | None:
    """Fit a linear regression on log ``actual_seconds``, which targets the typical duration and dampens outliers."""
    grouped = _with_features(records).groupBy(*_DURATION_CATEGORIES)
    training_df = grouped.agg(
        expr("avg(log_distance) as log_distance"),
        expr("avg(ln(actual_seconds)) as label"),
        expr("count(*) as weight"),
    )
    return _fit_pipeline(
        training_df,
        [*_DURATION_CATEGORIES, "log_distance"],
        LinearRegression(solver="normal"),
    )


def predict_duration(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``. The dropoff time and charges are not used as features.

    Predictions are clamped to the training range, ``SHORTEST_SECONDS`` to ``LONGEST_SECONDS``.
    """
    seconds = least(
        greatest(exp("prediction"), lit(SHORTEST_SECONDS)), lit(LONGEST_SECONDS)
    )
    return model.transform(_with_features(records)).select(
        *records.columns, seconds.alias("predicted_seconds")
    )


def train_zero_tip_model(card_trips: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression for whether a card record has no tip."""
    grouped = _with_features(card_trips).groupBy(
        *_TIP_CATEGORIES, expr("double(tip_amount_usd = 0) as label")
    )
    training_df = grouped.agg(expr("count(*) as weight"))
    return _fit_pipeline(
        training_df, _TIP_CATEGORIES, LogisticRegression(family="binomial", tol=1e-5)
    )


def predict_zero_tip(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Add ``zero_tip_probability``. The recorded tip and total are not used as features."""
    probability = vector_to_array("probability")[1]
    return model.transform(_with_features(records)).select(
        *records.columns, probability.alias("zero_tip_probability")
    )


def train_tip_model(card_trips: DataFrame) -> PipelineModel | None:
    """Fit the tip as a fraction of the bill, including zero tips. Weighting by the bill preserves the tip total.

    Finite tips are not capped. The bill is the fare plus every other finite, positive charge except the tip.
    """
    grouped = _with_features(card_trips.filter(is_finite("tip_amount_usd"))).groupBy(
        *_TIP_CATEGORIES
    )
    training_df = grouped.agg(
        expr("sum(tip_amount_usd) / sum(bill) as label"), F.sum("bill").alias("weight")
    )
    return _fit_pipeline(
        training_df, _TIP_CATEGORIES, LinearRegression(solver="normal")
    )


def estimate_tips(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Add ``estimated_tip_usd``. The recorded tip, total and payment type are not used as features."""
    tip = greatest("prediction", lit(0.0)) * col("bill")
    return model.transform(_with_features(records)).select(
        *records.columns, tip.alias("estimated_tip_usd")
    )


def _with_features(records: DataFrame) -> DataFrame:
    surcharge_cols = [
        RAW_TO_STAGED[name]
        for name in RAW_CHARGE_COLUMNS
        if name not in ("fare_amount", "tip_amount")
    ]
    total_surcharges = expr(
        " + ".join(
            f"if({name} > 0 and {is_finite(name)}, {name}, 0)"
            for name in surcharge_cols
        )
    )
    return records.withColumns(
        {
            "time_slot": _cross_features(
                is_weekend("pickup_datetime"), hour_of("pickup_datetime")
            ),
            "pickup_area": _cross_features("pickup_borough", "pickup_service_zone"),
            "dropoff_area": _cross_features("dropoff_borough", "dropoff_service_zone"),
            "rate": _cross_features("rate_code_id"),
            "vendor": _cross_features("vendor_id"),
            "distance_band": _cross_features(
                expr("floor(2 * log1p(trip_distance_miles))")
            ),
            "fare_band": _cross_features(expr("floor(2 * log1p(fare_amount_usd))")),
            "log_distance": expr("ln(trip_distance_miles + 0.1)"),
            "bill": col("fare_amount_usd") + total_surcharges,
        }
    )


def _fit_pipeline(
    training_df: DataFrame, feature_cols: Sequence[str], estimator: Estimator
) -> PipelineModel | None:
    training_df = materialize(training_df)
    if training_df.isEmpty():
        return None
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return Pipeline(
        stages=[hasher, estimator.setWeightCol("weight").setRegParam(_RIDGE_REG_PARAM)]
    ).fit(training_df)


def _cross_features(*cols: Column | str) -> Column:
    return concat_ws("|", *cols)
