"""Models of when each zone is busy. Both take distinct rides."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    weekday,
)

from meterhouse.analytics.demand import hourly_pickups
from meterhouse.functions.clock import HOURS_OF_DAY, at_hour, hour_of, is_weekend
from meterhouse.session import run_concurrently
from meterhouse.settings import Period
from meterhouse.sources.scratch import materialize

# A zone's own rhythm outweighs the city's in a slot once about this many rides were to be expected there.
_PRIOR_RIDES = 8

_CLUSTERING_SEEDS = range(6)
# The partitions steer the seeding of k-means, so their number must not follow the size of the input or the cluster.
_ZONE_PARTITIONS = 4


def forecast_demand(
    rides: DataFrame, history: Period, horizon_days: int = 7
) -> DataFrame:
    """Forecast and actual pickups for every hour of the days after ``history``, for each zone with rides in it.

    The forecast is the zone's share of the city's mean for that weekday and hour, corrected by how the zone departs
    from the city at that hour on working days or weekends. For a quiet zone the correction is shrunk towards none.
    """
    zone = "pickup_location_id"
    counts = materialize(hourly_pickups(rides))
    past = counts.filter((col("day") >= history.start) & (col("day") < history.end))
    such_days = ceil((history.days - datediff("day", lit(history.start)) % 7) / 7)
    past = past.withColumns(
        {"weekday": weekday("day"), "is_weekend": is_weekend("day")}
    )

    city = past.groupBy("is_weekend", "weekday", "hour").agg(
        F.sum(col("trips") / such_days).alias("city_mean"),
        F.sum("trips").alias("city_trips"),
    )
    city = city.withColumn(
        "city_trips", F.sum("city_trips").over(Window.partitionBy("is_weekend", "hour"))
    )
    shares = past.groupBy(zone).agg(
        (F.sum("trips") / past.agg(F.sum("trips")).scalar()).alias("share")
    )
    own = past.groupBy(zone, "is_weekend", "hour").agg(
        F.sum("trips").alias("own_trips")
    )

    hours = (
        shares.withColumn(
            "ahead", explode(sequence(lit(0), lit(24 * horizon_days - 1)))
        )
        .selectExpr(
            "*",
            f"date '{history.end}' + int(ahead div 24) as day",
            "ahead % 24L as hour",
        )
        .withColumns({"weekday": weekday("day"), "is_weekend": is_weekend("day")})
        .join(city, ["is_weekend", "weekday", "hour"], "left")
        .join(own, [zone, "is_weekend", "hour"], "left")
        .join(counts.filter(col("day") >= history.end), [zone, "day", "hour"], "left")
        .fillna(0)
    )
    correction = (col("own_trips") + _PRIOR_RIDES) / (
        col("share") * col("city_trips") + _PRIOR_RIDES
    )
    return hours.select(
        zone,
        at_hour("day", "hour").alias("hour_start"),
        col("trips").alias("actual_trips"),
        (col("share") * col("city_mean") * correction).alias("forecast_trips"),
    )


def cluster_by_hourly_profile(
    rides: DataFrame, clusters: int = 4, min_rides: int = 20
) -> DataFrame:
    """Cluster zones by the shares of their pickups in each hour of the day, with k-means.

    A cluster is named by its least zone id, and ``centre_distance`` says how typical a zone is of it. The best of
    several fixed seeds is kept and the zones are put in a fixed order, so the same rides give the same clusters.
    """
    zone = "pickup_location_id"
    by_hour = (
        rides.filter(isnotnull(zone))
        .groupBy(zone, hour_of("pickup_datetime").alias("hour"))
        .count()
    )
    shares = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in HOURS_OF_DAY
    )
    zones = by_hour.groupBy(zone).agg(
        F.sum("count").alias("trip_count"), expr(f"array({shares}) as profile")
    )
    zones = materialize(zones.filter(col("trip_count") >= min_rides))

    if zones.select("profile").distinct().count() <= clusters:
        assigned = zones.withColumn("centre", col("profile"))
    else:
        points = zones.withColumn("features", array_to_vector("profile"))
        in_order = points.repartition(_ZONE_PARTITIONS, zone).sortWithinPartitions(zone)
        model = _fit_best_kmeans(in_order, clusters)
        centres = lit([centre.tolist() for centre in model.clusterCenters()])
        assigned = model.transform(points).withColumn(
            "centre", centres[col("prediction")]
        )

    names = assigned.groupBy("centre").agg(F.min(zone).alias("cluster_id"))
    distance = "sqrt(aggregate(zip_with(profile, centre, (a, b) -> pow(a - b, 2)), 0D, (sum, term) -> sum + term))"
    return assigned.join(names, "centre").selectExpr(
        zone, "trip_count", "cluster_id", f"{distance} as centre_distance"
    )


def _fit_best_kmeans(zones: DataFrame, clusters: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=clusters, seed=seed, tol=1e-12, maxIter=1000).fit(zones)

    def shortfall(model: KMeansModel) -> tuple[int, float]:
        unused = clusters - sum(size > 0 for size in model.summary.clusterSizes)
        return unused, round(model.summary.trainingCost, 12)

    return min(
        run_concurrently(zones.sparkSession, fit, _CLUSTERING_SEEDS), key=shortfall
    )
