"""Graph algorithms with zones as vertices and routes as edges, built from distinct rides.

Rides are first aggregated to one row per route, so the tables joined in each iteration scale only with the number of
zones. Each pass is checkpointed to shared storage to truncate lineage, so losing an executor costs at most one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, shiftright

from meterhouse.columns import ROUTE_COLUMNS, TIME_COLUMNS
from meterhouse.functions.clock import elapsed_seconds
from meterhouse.operators.ranks import covers_position, with_positions
from meterhouse.sources.scratch import materialize

_WALK_STEPS_PER_JOB = 8
_IS_SELF_LOOP = "departures is not null"

# Path cost packs seconds into the high bits and link count into the low bits, so one sum or min handles both.
_LINK_BITS = 20


def zone_rank(
    rides: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each zone's weighted PageRank ``score``, along with its ``departures`` and ``arrivals``.

    The random walk follows an outgoing ride with probability ``damping``. Otherwise, or if the zone has no outgoing
    rides, it teleports to a random zone. The L1 error of the scores is at most ``tolerance``.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "the walk converges only with a damping below 1 and a positive tolerance"
        )
    transitions = _transition_probabilities(rides, damping)
    # Visits assume one teleport into each zone. They are proportional to the scores and need no per-step normalisation.
    zones = transitions.filter(_IS_SELF_LOOP).selectExpr(
        "location_id", f"1 / (1 - {damping}D) as visits"
    )
    while True:
        for _ in range(_WALK_STEPS_PER_JOB):
            zones = _random_walk_step(zones, transitions)
        zones = materialize(zones)
        total_visits, teleports_per_zone, l1_delta = zones.selectExpr(
            "sum(visits)",
            f"avg(visits * if(departures > 0, 1 - {damping}D, 1))",
            "sum(abs(visits - before))",
        ).first()
        # Each step's delta is at most ``damping`` times the previous one, and normalising at most doubles the error.
        if (
            total_visits is None
            or 2 * l1_delta / total_visits * damping / (1 - damping) <= tolerance
        ):
            score = (col("visits") / lit(total_visits)).alias("score")
            return zones.select("location_id", score, "departures", "arrivals")
        # Rescale to one teleport per zone to remove the slowest-converging error component.
        zones = zones.withColumn("visits", col("visits") / teleports_per_zone)


def zone_links(
    rides: DataFrame, min_rides: int = 3, min_seconds: int = 60
) -> DataFrame:
    """Return inter-zone routes with at least ``min_rides`` rides, and their lower median duration in whole seconds."""
    durations = rides.filter("pickup_location_id != dropoff_location_id").select(
        *ROUTE_COLUMNS, floor(elapsed_seconds(*TIME_COLUMNS)).alias("seconds")
    )
    histogram = (
        durations.filter(col("seconds") >= min_seconds)
        .groupBy(*ROUTE_COLUMNS, "seconds")
        .count()
    )
    is_median = covers_position(expr("(group_size - 1) div 2"))
    medians = with_positions(histogram, ROUTE_COLUMNS, "seconds").filter(
        is_median & (col("group_size") >= min_rides)
    )
    return medians.select(*ROUTE_COLUMNS, "seconds").toDF(
        "from_location_id", "to_location_id", "seconds"
    )


def fastest_paths(links: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over ``links``, returning travel time, link count and direct travel time.

    Ties are broken by fewest links. The maximum path length doubles each iteration: once all shortest paths of up to
    n links are known, any longer one of up to 2n links starts with a shortest path of exactly n links. Only those
    paths are extended, and iteration stops when there are none.
    """
    endpoint_cols = ["from_location_id", "to_location_id"]
    link_count = expr(f"cost % {1 << _LINK_BITS}")
    paths = materialize(
        links.selectExpr(
            *endpoint_cols,
            f"shiftleft(seconds, {_LINK_BITS}) + 1 as cost",
            "seconds as direct",
        )
    )
    max_links = 1
    while not (frontier := paths.filter(link_count == max_links)).isEmpty():
        # Repartition explicitly: the frontier is small, but the join fans each row out to every path from its endpoint.
        repartitioned = frontier.repartition(
            links.sparkSession.sparkContext.defaultParallelism, "from_location_id"
        )
        prefixes = repartitioned.selectExpr(
            "from_location_id", "to_location_id as via", "cost as cost_to_via"
        )
        suffixes = paths.selectExpr("from_location_id as via", "to_location_id", "cost")
        extended = prefixes.join(suffixes, "via").selectExpr(
            *endpoint_cols, "cost_to_via + cost as cost", "null as direct"
        )
        candidates = extended.filter("from_location_id != to_location_id").unionByName(
            paths
        )
        paths = materialize(
            candidates.groupBy(*endpoint_cols).agg(
                F.min("cost").alias("cost"), F.min("direct").alias("direct")
            )
        )
        max_links *= 2
    return paths.select(
        *endpoint_cols,
        shiftright("cost", _LINK_BITS).alias("travel_seconds"),
        link_count.alias("link_count"),
        col("direct").alias("direct_seconds"),
    )


def _transition_probabilities(rides: DataFrame, damping: float) -> DataFrame:
    """Return each route's transition probability, plus a zero-probability self-loop per zone holding its counts."""
    routes = materialize(
        rides.dropna(subset=ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .toDF("origin", "target", "rides")
    )
    endpoints = routes.selectExpr(
        "stack(2, origin, rides, 0L, target, 0L, rides) as (location_id, leaving, arriving)"
    )
    zones = endpoints.groupBy("location_id").agg(
        expr("sum(leaving) as departures"), expr("sum(arriving) as arrivals")
    )
    self_loops = zones.selectExpr("*", "location_id as target", "0D as chance")
    route_transitions = routes.join(zones, expr("origin = location_id")).selectExpr(
        "location_id", "target", f"{damping}D * rides / departures as chance"
    )
    return materialize(
        self_loops.unionByName(route_transitions, allowMissingColumns=True)
    )


def _random_walk_step(zones: DataFrame, transitions: DataFrame) -> DataFrame:
    """Update ``visits`` by one random walk step. The hint lets the join reuse the previous step's partitioning."""
    outgoing = transitions.join(
        zones.select("location_id", "visits").hint("shuffle_hash"), "location_id"
    )
    return outgoing.groupBy(expr("target as location_id")).agg(
        expr("1 + sum(visits * chance) as visits"),
        expr(f"max(if({_IS_SELF_LOOP}, visits, null)) as before"),
        expr("max(departures) as departures"),
        expr("max(arrivals) as arrivals"),
    )
