"""K-means clustering of sites into peer groups by lead time, cost and defects."""

import json
from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.draws import uniform
from sitegauge.operators.facts import build_order_facts, filter_priced_orders
from sitegauge.operators.quantiles import exact_median
from sitegauge.sources.tables import read_orders_and_lots
from sitegauge.storage import checkpoint_with_metrics

PROFILE_FEATURES = ("avg_lead_days", "median_cost", "defects_per_lot")

# All k-means restarts share each pass over the sites. After SHARED_ITERATIONS, only the lowest-cost run continues.
KMEANS_RESTARTS = 32
SHARED_ITERATIONS = 5


def build_site_profiles(
    orders: DataFrame, lots: DataFrame, min_rows: int = 30
) -> DataFrame:
    """Return mean lead time, median cost and defects per lot for sites with at least ``min_rows`` values of each."""
    lead_times = (
        build_order_facts(orders)
        .filter("completed_ts >= created_ts")
        .select("site", "lead_days")
    )
    means = (
        lead_times.unionByName(
            lots.filter("defects >= 0").select("site", "defects"),
            allowMissingColumns=True,
        )
        .groupBy("site")
        .agg(
            F.avg("lead_days").alias("avg_lead_days"),
            F.avg("defects").alias("defects_per_lot"),
            F.expr("least(count(lead_days), count(defects)) AS rows"),
        )
    )
    costs = exact_median(
        filter_priced_orders(orders).filter("cost > 0"), ["site"], "cost", "median_cost"
    )
    return (
        means.join(costs, "site")
        .filter(f"least(rows, value_count) >= {min_rows}")
        .select("site", *PROFILE_FEATURES)
    )


def assign_peer_groups(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each site to the ``peer_group`` with the nearest centre. Groups are numbered from 1 by first site."""
    points = _standardize_profiles(profiles)
    run_centers = _initialize_centers(points, num_clusters)
    if not run_centers.size:
        return points.select(*profiles.columns, F.lit(1).alias("peer_group"))

    for iteration in count(1):
        summaries = _summarize_clusters(points, run_centers)
        if iteration == SHARED_ITERATIONS:
            best_run = np.argmin(
                [sum(row.cost for row in clusters.values()) for clusters in summaries]
            )
            run_centers, summaries = run_centers[[best_run]], [summaries[best_run]]
        new_centers = np.array(
            [_update_centers(clusters, run_centers.shape[1]) for clusters in summaries]
        )
        if iteration >= SHARED_ITERATIONS and np.allclose(
            new_centers, run_centers, rtol=0, atol=1e-11
        ):
            break
        run_centers = new_centers

    (clusters,) = summaries
    by_first_site = sorted(clusters, key=lambda center: clusters[center].first_site)
    group_id = F.array_position(F.lit(by_first_site), F.col("nearest.center")).cast(
        "int"
    )
    return _with_nearest_center(points, run_centers).select(
        *profiles.columns, group_id.alias("peer_group")
    )


def _standardize_profiles(profiles: DataFrame) -> DataFrame:
    """Add ``point``, the vector of feature z-scores across all sites. Constant features are set to 0."""
    stat_exprs = {
        name: F.expr(
            f"array(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
        )
        for name in PROFILE_FEATURES
    }
    profiles, metrics = checkpoint_with_metrics(profiles, **stat_exprs)

    def standardize(name: str) -> Column:
        mean, stddev = metrics[name]
        return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)

    return profiles.withColumn("point", F.array(*map(standardize, PROFILE_FEATURES)))


def _with_nearest_center(points: DataFrame, run_centers: np.ndarray) -> DataFrame:
    """Return one row per point and run (``try_no``), with the ``nearest`` ``center`` and its squared ``distance``."""
    all_centers = F.from_json(
        F.lit(json.dumps(run_centers.tolist())), "array<array<array<double>>>"
    )
    distance = " + ".join(
        f"pow(point[{axis}] - place[{axis}], 2)"
        for axis in range(len(PROFILE_FEATURES))
    )
    nearest = f"array_min(transform(centers, (place, number) -> struct({distance} AS distance, number AS center)))"
    points_per_run = points.select(
        "*", F.posexplode(all_centers).alias("try_no", "centers")
    )
    return points_per_run.withColumn("nearest", F.expr(nearest))


def _summarize_clusters(
    points: DataFrame, run_centers: np.ndarray
) -> list[dict[int, Row]]:
    """Collect each cluster's ``mean``, ``cost``, ``first_site`` and ``farthest`` point, by run and centre index."""
    grouped = _with_nearest_center(points, run_centers).groupBy(
        "try_no", "nearest.center"
    )
    summary = grouped.agg(
        F.array(
            *[F.avg(F.col("point")[axis]) for axis in range(len(PROFILE_FEATURES))]
        ).alias("mean"),
        F.sum("nearest.distance").alias("cost"),
        F.min("site").alias("first_site"),
        F.max(F.struct("nearest.distance", "point")).alias("farthest"),
    )
    clusters_by_run = defaultdict(dict)
    for row in summary.collect():
        clusters_by_run[row.try_no][row.center] = row
    return [clusters_by_run[run] for run in range(len(run_centers))]


def _update_centers(clusters: dict[int, Row], num_clusters: int) -> np.ndarray:
    """Return each cluster's mean, reseeding empty clusters with the point farthest from its assigned centre."""
    farthest_point = max(row.farthest for row in clusters.values()).point
    return np.array(
        [
            clusters[center].mean if center in clusters else farthest_point
            for center in range(num_clusters)
        ]
    )


def _initialize_centers(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Choose ``num_clusters`` k-means++ centres per run, or fewer if there are not enough distinct points.

    Sites are sampled with probability proportional to their squared distance from the nearest existing centre:
    each draws an exponential variate with that rate, and the smallest is selected.
    """
    run_centers = np.empty((KMEANS_RESTARTS, 0, len(PROFILE_FEATURES)))
    for center_index in range(num_clusters):
        rate = F.coalesce("nearest.distance", F.lit(1.0))
        sampling_key = (
            -F.log1p(-uniform(center_index, "center", "try_no", "site")) / rate
        )
        candidates = _with_nearest_center(points, run_centers).filter(rate > 0)
        sampled = (
            candidates.groupBy("try_no").agg(F.min_by("point", sampling_key)).collect()
        )
        if len(sampled) < KMEANS_RESTARTS:
            break
        run_centers = np.concatenate(
            [run_centers, [[point] for _, point in sorted(sampled)]], axis=1
        )
    return run_centers


def peer_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into four peer groups by lead time, cost and defects for like-for-like comparison."""
    return assign_peer_groups(
        build_site_profiles(*read_orders_and_lots(spark, data_dir))
    )
