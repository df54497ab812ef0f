"""Change data capture between two snapshots of the trip fact table, for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from meterhouse.columns import STAGED_COLUMNS, TRIP_KEY
from meterhouse.functions.amounts import TOTAL_TYPE, total_or_zero
from meterhouse.functions.clock import day_of
from meterhouse.operators.combining import union_with_label
from meterhouse.operators.dedupe import (
    drop_suspects,
    preferred_records,
    find_matching_records,
)
from meterhouse.sources.scratch import materialize

_PAYLOAD_COLUMNS = [
    name for name in STAGED_COLUMNS if name not in (*TRIP_KEY, "source_filename")
]


def diff_trips(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two snapshots of trusted, staged trips into one ``insert``, ``update`` or ``delete`` row per changed trip.

    A change in source filename alone is not an update. ``revenue_change_usd`` sums to the net change in revenue.
    """

    def prepare_for_join(trips: DataFrame, alias: str) -> DataFrame:
        record = struct(struct(*_PAYLOAD_COLUMNS).alias("content"), "source_filename")
        # Struct comparison is null-safe. The pickup time, never null here, gives the join an efficient sort prefix.
        return trips.select(
            "pickup_datetime", struct(*TRIP_KEY).alias("key"), record.alias(alias)
        )

    joined = prepare_for_join(before, "old").join(
        prepare_for_join(after, "new"), ["pickup_datetime", "key"], "full"
    )
    old_total = "old.content.total_amount_usd"
    new_total = "new.content.total_amount_usd"
    return joined.filter("not old.content <=> new.content").selectExpr(
        "key.*",
        "case when old is null then 'insert' when new is null then 'delete' else 'update' end as change_type",
        f"{old_total} as old_total_usd",
        f"{new_total} as new_total_usd",
        "old.source_filename as old_filename",
        "new.source_filename as new_filename",
        f"cast(coalesce({new_total}, 0) - coalesce({old_total}, 0) as {TOTAL_TYPE}) as revenue_change_usd",
    )


def get_late_record_changes(loaded: DataFrame, late: DataFrame) -> DataFrame:
    """Return the fact table changes (see :func:`diff_trips`) from merging ``late`` records into ``loaded`` records.

    Both inputs must be cleansed. Only trips with a late-arriving record are deduplicated.
    """
    before = materialize(preferred_records(find_matching_records(late, loaded)))
    after = preferred_records(before.unionByName(late))
    return diff_trips(drop_suspects(before), drop_suspects(after))


def daily_impact(
    before: DataFrame, after: DataFrame, unchanged: DataFrame
) -> DataFrame:
    """Compare trips and revenue per pickup date before and after an update, and count removed and restored trips.

    ``before`` and ``after`` hold the trusted trips of the rewritten partitions and are compared by trip key.
    ``unchanged`` holds all other trusted trips, which are aggregated without comparison.
    """
    combined = union_with_label("side", {"before": before, "after": after})
    compared = combined.groupBy(*TRIP_KEY).agg(
        expr("max(side = 'before') as was_there"),
        expr("max(side = 'after') as is_there"),
        expr("max(if(side = 'before', total_amount_usd, null)) as old_total"),
        expr("max(if(side = 'after', total_amount_usd, null)) as new_total"),
    )
    trips = compared.union(
        unchanged.selectExpr(
            *TRIP_KEY, "true", "true", "total_amount_usd", "total_amount_usd"
        )
    )
    return trips.groupBy(day_of("pickup_datetime").alias("pickup_date")).agg(
        expr("count_if(was_there) as trips_before"),
        expr("count_if(is_there) as trips_after"),
        expr("count_if(not is_there) as removed_trips"),
        expr("count_if(not was_there) as restored_trips"),
        total_or_zero("old_total").alias("revenue_before_usd"),
        total_or_zero("new_total").alias("revenue_after_usd"),
    )
