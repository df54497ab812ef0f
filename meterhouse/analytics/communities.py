"""Community detection on the zone graph, to find service areas whose trips are mostly internal.

Each zone starts in its own community. Each iteration uses joins to compute the modularity gain of every zone move and
community merge, then applies many of them in parallel. Two rules prevent conflicts: a community is either a source or
a target within an iteration, and a move's gain must exceed a penalty for all higher-priority moves with the same
source or target. Modularity therefore increases every iteration, with no randomness or size-dependent behaviour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    struct,
)

from meterhouse.columns import ROUTE_COLUMNS
from meterhouse.operators.combining import broadcast_if_small
from meterhouse.sources.scratch import materialize


def zone_communities(rides: DataFrame, min_gain: float = 1e-9) -> DataFrame:
    """Assign each zone to a community, labelled by its lowest zone id. Rides within a single zone are ignored.

    Iteration stops when no move or merge would increase ``modularity`` by more than ``min_gain``.
    """
    routes = (
        rides.groupBy(*ROUTE_COLUMNS)
        .count()
        .toDF("origin", "target", "rides")
        .filter("origin != target")
    )
    bidirectional = routes.selectExpr(
        "stack(2, origin, target, target, origin) as (location_id, other)", "rides"
    )
    edges = materialize(
        bidirectional.groupBy("location_id", "other").agg(F.sum("rides").alias("rides"))
    )
    zones = edges.groupBy("location_id").agg(F.sum("rides").alias("ride_count"))
    members = materialize(zones.withColumn("community_id", col("location_id")))
    (total_degree,) = members.selectExpr("coalesce(sum(ride_count), 1)").first()

    while True:
        candidates = materialize(
            _best_candidate_moves(members, edges, total_degree).filter(
                col("gain") > min_gain * total_degree / 2
            )
        )
        if candidates.isEmpty():
            break
        members = materialize(
            _apply_moves(members, _select_compatible_moves(candidates, total_degree))
        )

    modularity_term = f"sum(if(partner = community_id, rides, 0)) / {total_degree} - pow(sum(rides) / {total_degree}, 2)"
    agg_exprs = F.min("location_id").alias("least_zone"), expr(modularity_term).alias(
        "term"
    )
    communities = materialize(
        _with_community_labels(edges, members).groupBy("community_id").agg(*agg_exprs)
    )
    return members.join(broadcast_if_small(communities), "community_id").select(
        "location_id",
        "ride_count",
        col("least_zone").alias("community_id"),
        communities.agg(F.sum("term")).scalar().alias("modularity"),
    )


def _with_community_labels(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Add each edge's source ``community_id`` and ``ride_count``, and its target's community as ``partner``."""
    members = broadcast_if_small(members)
    target_labels = members.selectExpr(
        "location_id as other", "community_id as partner"
    )
    return edges.join(target_labels, "other").join(members, "location_id")


def _best_candidate_moves(
    members: DataFrame, edges: DataFrame, total_degree: int
) -> DataFrame:
    """Return the best target community (``partner``) for each ``mover``: a zone, or the whole community if null.

    ``gain`` is measured in rides: the change in intra-community rides minus the change expected under the null model.
    """
    volumes = members.groupBy("community_id").agg(
        F.sum("ride_count").cast("double").alias("volume")
    )
    candidate_edges = _with_community_labels(edges, members).selectExpr(
        "community_id",
        "partner",
        "rides",
        "stack(2, location_id, ride_count, null, null) as (mover, ride_count)",
    )
    edge_weights = candidate_edges.groupBy(
        "community_id", "mover", "ride_count", "partner"
    ).agg(F.sum("rides").alias("rides"))
    mover_window = Window.partitionBy("community_id", "mover")
    lost_internal_rides = F.sum(
        expr("if(partner = community_id and mover is not null, rides, 0)")
    ).over(mover_window)
    candidates = (
        edge_weights.join(volumes, "community_id")
        .join(volumes.toDF("partner", "partner_volume"), "partner")
        .withColumns(
            {
                "left_behind": lost_internal_rides,
                "weight": coalesce("ride_count", "volume"),
            }
        )
        .filter("partner != community_id and not ride_count <=> volume")
        .withColumn(
            "gain",
            expr(
                f"rides - left_behind - weight * (partner_volume - volume + weight) / {total_degree}"
            ),
        )
    )
    ranked = candidates.withColumn(
        "rank", row_number().over(mover_window.orderBy(desc("gain"), "partner"))
    )
    return ranked.filter("rank = 1").select(
        "community_id", "mover", "weight", "partner", "gain"
    )


def _select_compatible_moves(candidates: DataFrame, total_degree: int) -> DataFrame:
    """Select moves that still increase modularity when applied together. The best move is always included."""
    priority = struct("gain", -col("weight"), "community_id", "mover")
    endpoints = candidates.select(
        explode(array("community_id", "partner")).alias("party"),
        priority.alias("merit"),
    )
    # A community's best move determines whether it is a source or a target, and whether it moves zones or merges.
    roles = endpoints.groupBy("party").agg(F.max("merit").alias("best"))
    roles = roles.selectExpr(
        "party", "best.community_id = party as gives", "best.mover is null as gives_all"
    )
    source_roles = roles.toDF("community_id", "gives", "gives_all")
    target_roles = roles.toDF("partner", "partner_gives", "unused")
    eligible = candidates.join(source_roles, "community_id").join(
        target_roles, "partner"
    )
    eligible = eligible.filter(
        "gives and not partner_gives and gives_all = (mover is null)"
    )

    preceding_window = Window.orderBy(priority.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_weights = (
        F.sum("weight").over(preceding_window.partitionBy(key))
        for key in ("community_id", "partner")
    )
    penalty = (
        col("weight")
        * sum(coalesce(weight, lit(0.0)) for weight in preceding_weights)
        / total_degree
    )
    return eligible.withColumn("charge", penalty).filter("gain > charge")


def _apply_moves(members: DataFrame, selected_moves: DataFrame) -> DataFrame:
    merges = selected_moves.filter("mover is null").selectExpr(
        "community_id", "partner as merged_into"
    )
    zone_moves = selected_moves.selectExpr(
        "mover as location_id", "partner as moved_to"
    )
    joined = members.join(merges, "community_id", "left").join(
        zone_moves, "location_id", "left"
    )
    new_community_id = coalesce("moved_to", "merged_into", "community_id")
    return joined.select(
        "location_id", "ride_count", new_community_id.alias("community_id")
    )
