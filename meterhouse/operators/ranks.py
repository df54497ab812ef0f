"""Exact order statistics per group, without sorting a group or collecting it in one task.

Spark's ``percentile`` collects all distinct values of a group in one buffer. Here the first pass builds a histogram
of narrow value buckets (``band``), which partial aggregation keeps small, and finds the bucket containing each
requested rank. The second pass keeps only the rows in those buckets and sorts their distinct values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    inline,
    lit,
    log,
    struct,
    when,
)

from meterhouse.operators.combining import broadcast_if_small
from meterhouse.sources.scratch import materialize

# Maps a group size to a zero-based position within the group.
Rank = Callable[[Column], Column]

# Log-scale buckets for a positive measure: adjacent buckets differ by about 0.1%.
_BANDS_PER_LOG_UNIT = 1000


def values_at_ranks(
    df: DataFrame,
    group_by: Sequence[str],
    value: Column,
    band: Column,
    ranks: Mapping[str, Rank],
) -> DataFrame:
    """Return one row per group with ``group_size`` and a column per entry in ``ranks`` for the ``value`` at that rank.

    ``value`` must not be null, and ``band`` must be non-decreasing in ``value``. Null keys form their own group.
    """
    bucketed = df.select(*group_by, value.alias("value"), band.alias("band"))
    buckets = with_positions(
        bucketed.groupBy(*group_by, "band").count(), group_by, "band"
    )
    rank_structs = [
        struct(lit(name).alias("name"), rank_fn(col("group_size")).alias("rank"))
        for name, rank_fn in ranks.items()
    ]
    target_buckets = materialize(
        buckets.select("*", inline(array(*rank_structs)))
        .filter(covers_position(col("rank")))
        .groupBy(
            *(
                col(name).alias(f"target_{name}")
                for name in (*group_by, "band", "group_size")
            )
        )
        .agg(
            expr("collect_list(struct(name, rank - first_position as rank)) as wanted")
        )
    )
    in_target_bucket = expr(
        " and ".join(f"`{name}` <=> `target_{name}`" for name in (*group_by, "band"))
    )
    candidates = bucketed.join(
        broadcast_if_small(target_buckets), in_target_bucket, "left_semi"
    )
    values = with_positions(
        candidates.groupBy(*group_by, "band", "value").count(),
        [*group_by, "band"],
        "value",
    )
    matched = (
        values.join(target_buckets, in_target_bucket)
        .select("*", inline("wanted"))
        .filter(covers_position(col("rank")))
    )
    return matched.groupBy(*group_by, col("target_group_size").alias("group_size")).agg(
        *(F.max(when(col("name") == name, col("value"))).alias(name) for name in ranks)
    )


def exact_percentiles(
    df: DataFrame, group_by: Sequence[str], measure: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``group_size`` and linearly interpolated percentiles of a positive ``measure`` for each group."""
    ranks: dict[str, Rank] = {}
    for name, quantile in quantiles.items():
        ranks[f"{name}_below"] = lambda size, quantile=quantile: floor(
            quantile * (size - 1)
        )
        ranks[f"{name}_above"] = lambda size, quantile=quantile: ceil(
            quantile * (size - 1)
        )
    bounds = values_at_ranks(
        df, group_by, col(measure), floor(log(measure) * _BANDS_PER_LOG_UNIT), ranks
    )

    def interpolate(name: str, quantile: float) -> Column:
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        return (
            lower + (upper - lower) * (quantile * (col("group_size") - 1) % 1)
        ).alias(name)

    return bounds.select(
        *group_by,
        "group_size",
        *(interpolate(name, quantile) for name, quantile in quantiles.items()),
    )


def with_positions(
    histogram: DataFrame, group_by: Sequence[str], value: str
) -> DataFrame:
    """Add ``first_position`` and ``group_size`` to a histogram in which each row represents ``count`` equal values.

    Each group's histogram is sorted in a single task, so this is only suitable for values of bounded cardinality.
    """
    window = Window.partitionBy(*group_by).orderBy(value)
    first_position = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("count")
    group_size = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return histogram.withColumns(
        {"first_position": first_position, "group_size": group_size}
    )


def covers_position(position: Column) -> Column:
    """Return a predicate for whether a row from :func:`with_positions` contains the value at ``position``."""
    return position.between(
        col("first_position"), col("first_position") + col("count") - 1
    )
