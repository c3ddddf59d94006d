"""K-means clustering of units by their monthly outage profiles.

Each feed is clustered separately, no cluster is empty, and each centroid is the exact mean of its members. MLlib's
k-means guarantees none of this, so each iteration is an aggregation from one row per unit to one row per feed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.analytics.scope import UNIT_KEY, per_feed
from wattledger.operators.joins import lookup_join
from wattledger.operators.sizes import select_with_size_bound
from wattledger.operators.staging import stage

MONTHS = range(1, 13)
# Rounding removes the floating-point differences between equal means that were summed in a different order.
PROFILE_DECIMALS = 10
SETTLED_SHARE = 0.02

# Per-feed model state: the current centroids (``centres``), the previous centroids whose cluster assignments produced
# them (``seeds``, empty right after seeding), and whether the feed has converged (``settled``).
_FIT = ("feed_id", "seeds", "centres", "settled")
_NO_CENTRES = "CAST(array() AS ARRAY<ARRAY<DOUBLE>>)"


@dataclass(frozen=True)
class Clustering:
    """``units`` with their ``cluster_no`` and ``distance``, and ``centres`` with a row per cluster and month."""

    units: DataFrame
    centres: DataFrame

    def drop(self, column: str) -> "Clustering":
        return Clustering(self.units.drop(column), self.centres.drop(column))


def build_monthly_profiles(outages: DataFrame) -> DataFrame:
    """Compute each unit's mean outage percentage per calendar month, imputing missing months with its overall mean."""
    monthly_totals = outages.groupBy(
        *UNIT_KEY, F.month("period_date").alias("month_no")
    ).agg(F.sum("percent_outage").alias("total"), F.count("*").alias("readings"))
    mean = F.sum("total") / F.sum("readings")
    month_mean = F.col("total") / F.col("readings")
    profile = (
        F.coalesce(F.max(F.when(F.col("month_no") == month, month_mean)), mean)
        for month in MONTHS
    )
    return monthly_totals.groupBy(*UNIT_KEY).agg(
        mean.alias("mean_percent"),
        F.array(*(F.round(value, PROFILE_DECIMALS) for value in profile)).alias(
            "profile"
        ),
    )


@per_feed
def cluster_units(outages: DataFrame, clusters: int = 4) -> Clustering:
    """Group the units into ``clusters`` non-empty clusters, or one per distinct profile if there are fewer.

    Iterates until at most ``SETTLED_SHARE`` of a feed's units would be reassigned. Convergence is guaranteed because
    every update reduces the total squared distance between units and their centroids.
    """
    profiles = stage(build_monthly_profiles(outages), "profiles")
    feeds = profiles.select("feed_id").distinct()
    fits = stage(
        feeds.selectExpr("feed_id", _NO_CENTRES, _NO_CENTRES, "false").toDF(*_FIT),
        "fits",
    )
    fits = _add_seeds(profiles, fits, clusters)
    while not fits.filter("NOT settled").isEmpty():
        fits = stage(
            fits.filter("settled").union(_run_kmeans_iteration(profiles, fits)), "fits"
        )
        has_empty_cluster = F.array_size("centres") < F.array_size("seeds")
        if not (
            to_reseed := select_with_size_bound(fits, *_FIT, where=has_empty_cluster)
        ).isEmpty():
            fits = stage(
                fits.filter(~has_empty_cluster).union(
                    _add_seeds(profiles, to_reseed, clusters)
                ),
                "fits",
            )

    units = lookup_join(profiles, fits, ["feed_id"], ["generator_id"]).withColumn(
        "cluster_no", _nearest_centroid("seeds")
    )
    distance = F.sqrt(_squared_distances("centres")[F.col("cluster_no")]).alias(
        "distance"
    )
    sizes = (
        units.groupBy("feed_id", "cluster_no")
        .agg(F.count("*").alias("units"))
        .join(fits, "feed_id")
    )
    months = sizes.select(
        "*",
        F.posexplode(F.col("centres")[F.col("cluster_no")]).alias(
            "position", "mean_percent"
        ),
    )
    return Clustering(
        units.select(*UNIT_KEY, "mean_percent", "cluster_no", distance),
        months.select(
            "feed_id",
            "cluster_no",
            (F.col("position") + 1).alias("month_no"),
            "units",
            "mean_percent",
        ),
    )


def _squared_distances(centres: str) -> Column:
    def squared_distance(centroid: Column) -> Column:
        diffs = F.zip_with("profile", centroid, lambda value, mean: value - mean)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    return F.transform(centres, squared_distance)


def _nearest_centroid(centres: str) -> Column:
    indexed = F.transform(
        _squared_distances(centres),
        lambda distance, index: F.struct(distance, index.alias("no")),
    )
    return F.array_min(indexed)["no"]


def _add_seeds(profiles: DataFrame, fits: DataFrame, wanted: int) -> DataFrame:
    """Sample profiles as centroids until each feed has ``wanted`` centroids or no distinct profile remains.

    As in k-means++, sampling is weighted by squared distance to the nearest existing centroid, so a large distant
    group is more likely to get a centroid than a single outlier. Sampling is hash-based and therefore deterministic.
    """
    count = F.array_size("centres")
    weight = F.coalesce(F.array_min(_squared_distances("centres")), F.lit(1.0))
    sample_key = -F.log((F.hash("generator_id", count) + 2**31 + 0.5) / 2**32) / weight
    for _ in range(wanted):
        candidates = lookup_join(profiles, fits, ["feed_id"], ["generator_id"]).filter(
            (count < wanted) & (weight > 0)
        )
        sampled = candidates.groupBy("feed_id").agg(
            F.min(F.struct(sample_key.alias("draw"), "profile"))["profile"].alias(
                "drawn"
            )
        )
        updates = {
            "centres": F.array_compact(F.array_append("centres", F.col("drawn"))),
            "seeds": F.expr(_NO_CENTRES),
        }
        fits = stage(
            fits.join(sampled, "feed_id", "left").withColumns(updates).select(*_FIT),
            "fits",
        )
    return fits


def _run_kmeans_iteration(profiles: DataFrame, fits: DataFrame) -> DataFrame:
    """Run one iteration per unconverged feed: mark it converged, or recompute its non-empty clusters' centroids."""
    fits = select_with_size_bound(fits, *_FIT, where="NOT settled")
    units = lookup_join(profiles, fits, ["feed_id"], ["generator_id"]).withColumn(
        "cluster_no", _nearest_centroid("centres")
    )
    cluster_stats = units.groupBy("feed_id", "cluster_no").agg(
        F.array(*(F.avg(F.element_at("profile", month)) for month in MONTHS)).alias(
            "mean"
        ),
        F.count("*").alias("units"),
        F.count_if(~F.col("cluster_no").eqNullSafe(_nearest_centroid("seeds"))).alias(
            "moved"
        ),
    )
    updates = cluster_stats.groupBy("feed_id").agg(
        F.sort_array(F.collect_list(F.struct("cluster_no", "mean")))["mean"].alias(
            "means"
        ),
        (F.sum("moved") <= SETTLED_SHARE * F.sum("units")).alias("stays"),
    )
    joined = fits.join(updates, "feed_id")
    return joined.selectExpr(
        "feed_id", "if(stays, seeds, centres)", "if(stays, centres, means)", "stays"
    ).toDF(*_FIT)
