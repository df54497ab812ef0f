"""Anomaly scoring for meter faults that fixed bounds miss.

A fare of 60 dollars is within bounds, but implausible for half a mile in four minutes. Each measure is therefore
compared with a peer group: distance with trips on the same route, duration with trips of similar distance, and fare
with trips of the same rate and similar distance and duration. The model is a table of each peer group's median and
spread. Both are derived from quartiles, so they are robust to outliers in the training records.

The functions expect unrounded records enriched with pickup and dropoff zone attributes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lit,
    rint,
    struct,
    when,
)

from meterhouse.columns import ROUTE_COLUMNS, TIME_COLUMNS, TRIP_KEY
from meterhouse.functions.clock import elapsed_seconds
from meterhouse.functions.conditions import holds, is_finite
from meterhouse.functions.keys import key_hash
from meterhouse.operators.cleansing import is_valid_trip, is_suspect
from meterhouse.operators.combining import broadcast_if_small
from meterhouse.operators.ranks import covers_position, with_positions
from meterhouse.settings import DEFAULT_RULES, Rules

# Peer groups for each measure, most specific first. A group that is too small falls back to the next.
_PEER_GROUPS = (
    ("distance", ROUTE_COLUMNS),
    (
        "distance",
        (
            "pickup_borough",
            "pickup_service_zone",
            "dropoff_borough",
            "dropoff_service_zone",
        ),
    ),
    ("distance", ()),
    ("duration", ("distance_band", "pickup_borough")),
    ("duration", ("distance_band",)),
    ("fare", ("rate_code_id", "distance_band", "duration_band")),
    ("fare", ("rate_code_id", "distance_band")),
    ("fare", ()),
)
_MEASURE_COLUMNS = {"distance": "trip_distance_miles", "fare": "fare_amount_usd"}
MIN_PEERS = 30

# Measures are quantized to one-percent steps on a roughly logarithmic scale, which bounds each histogram's size.
_STEPS_PER_BAND = 25
_MIN_SPREAD = 10
_IQR_IN_SIGMAS = 1.349


def fit_peer_baselines(records: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """Compute ``median`` and ``spread`` per group of at least ``min_peers`` records, keyed by the hash ``peers``."""
    memberships = [
        struct(_peer_group_hash(i).alias("peers"), col(name).alias("value"))
        for i, (name, _) in enumerate(_PEER_GROUPS)
    ]
    values = _with_measures(records).select(inline(array(*memberships))).dropna()
    histogram = with_positions(
        values.groupBy("peers", "value").count(), ["peers"], "value"
    )
    q1, median, q3 = (
        F.max(when(covers_position(expr(f"group_size * {n} div 4")), col("value")))
        for n in (1, 2, 3)
    )
    spread = greatest((q3 - q1) / _IQR_IN_SIGMAS, lit(_MIN_SPREAD))
    large_groups = histogram.filter(col("group_size") >= min_peers).groupBy("peers")
    return large_groups.agg(median.alias("median"), spread.alias("spread"))


def score_records(
    records: DataFrame,
    baselines: DataFrame,
    threshold: float = 6,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Score every record against its peer baselines, skipping measures that are missing or have no peer group.

    ``distance_z``, ``duration_z`` and ``fare_z`` are robust z-scores. ``anomaly_score`` is their largest absolute
    value. At or above ``threshold``, ``suspected_fault`` names the cause, such as ``fare_too_high``.
    ``passes_fixed_bounds`` indicates whether the record's values would pass the cleansing rules.

    A record with no scorable measure has a null score and ``is_judged`` false. An infinite or NaN reading is always
    a fault, such as ``fare_not_finite``, and gets an infinite score.
    """
    scored = _with_measures(records)
    baselines = broadcast_if_small(baselines)
    z_scores: dict[str, list[Column]] = {}
    for i, (name, _) in enumerate(_PEER_GROUPS):
        scored = scored.join(
            baselines.alias(f"norm_{i}"),
            _peer_group_hash(i) == col(f"norm_{i}.peers"),
            "left",
        )
        z_scores.setdefault(name, []).append(
            expr(f"({name} - norm_{i}.median) / norm_{i}.spread")
        )
    scored = scored.withColumns(
        {f"{name}_z": coalesce(*candidates) for name, candidates in z_scores.items()}
    )
    non_finite_fault = coalesce(
        *(
            when(~expr(is_finite(column)), f"{name}_not_finite")
            for name, column in _MEASURE_COLUMNS.items()
        )
    )
    max_abs_z = greatest(*(F.abs(f"{name}_z") for name in z_scores))
    scored = scored.withColumn(
        "anomaly_score",
        when(non_finite_fault.isNotNull(), math.inf).otherwise(max_abs_z),
    )
    outlier_faults = (
        expr(
            f"case anomaly_score when {name}_z then '{name}_too_high' when -{name}_z then '{name}_too_low' end"
        )
        for name in z_scores
    )
    is_anomaly = col("anomaly_score") >= threshold
    return scored.select(
        *TRIP_KEY,
        "source_filename",
        "trip_distance_miles",
        "fare_amount_usd",
        *(f"{name}_z" for name in z_scores),
        "anomaly_score",
        col("anomaly_score").isNotNull().alias("is_judged"),
        is_anomaly.alias("is_anomaly"),
        when(is_anomaly, coalesce(non_finite_fault, *outlier_faults)).alias(
            "suspected_fault"
        ),
        expr(
            f"{holds(is_valid_trip(rules.fare_floor))} and not {is_suspect(rules.bounds)} as passes_fixed_bounds"
        ),
    )


def _with_measures(records: DataFrame) -> DataFrame:
    def quantize(value: Column) -> Column:
        # asinh is logarithmic for large values, but also defined for the zero and negative ones faulty meters send.
        return rint(100 * asinh(value)).try_cast("int")

    quantized = records.withColumns(
        {
            "distance": quantize(col("trip_distance_miles")),
            "duration": quantize(elapsed_seconds(*TIME_COLUMNS) / 120),
            "fare": quantize(col("fare_amount_usd")),
        }
    )
    bands = (
        f"{name} div {_STEPS_PER_BAND} as {name}_band"
        for name in ("distance", "duration")
    )
    return quantized.selectExpr("*", *bands)


def _peer_group_hash(group_index: int) -> Column:
    return key_hash(_PEER_GROUPS[group_index][1], seed=group_index)
