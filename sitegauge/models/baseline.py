"""Per-site cost baselines computed by iterative sigma clipping.

A naive implementation scans the orders once per iteration, and skewed costs need dozens of iterations. Instead,
each site's costs are aggregated into a histogram (count, mean, variance, min and max per bin) and clipping runs
on the bins. The result is exact unless a clipping bound falls inside a bin. In that case Spark refines only the
affected bins and the site is clipped again, so all sites finish in a few passes and the UDF never sees raw orders.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sitegauge.functions.numbers import signed_log
from sitegauge.operators.facts import filter_priced_orders
from sitegauge.operators.lookup import Lookup
from sitegauge.sources.tables import read_orders
from sitegauge.storage import materialize_with_metrics

# Bins per natural-log unit at each refinement level. Bins at the finest level split into distinct cost values.
BINS_PER_LEVEL = (2**4, 2**20, 2**36)

# Clipping bounds are inclusive; this margin stops floating-point error from excluding a cost on the bound.
ROUNDING_MARGIN = 1 + 1e-12

_CLIP_RESULT_SCHEMA = pa.schema(
    {
        "site": pa.string(),
        "kept_count": pa.int64(),
        "removed_count": pa.int64(),
        "round_count": pa.int32(),
        "mean_cost": pa.float64(),
        "min_cost": pa.float64(),
        "max_cost": pa.float64(),
        "to_split": pa.list_(pa.int64()),
    }
)


def compute_clipped_cost_baseline(
    orders: DataFrame, num_stddevs: float = 3
) -> DataFrame:
    """Summarise each site's costs after iteratively removing outliers beyond ``num_stddevs`` from the mean."""
    if num_stddevs <= 1:
        raise ValueError("A limit of one deviation or less could remove every cost")

    def clip_site(bins: pa.Table) -> pa.Table:
        return _sigma_clip_site(bins, num_stddevs)

    costs = filter_priced_orders(orders).select("site", "cost")
    pending = costs.withColumn("split", F.expr("cast(array() AS array<bigint>)"))
    splits = None
    exact_results = []
    while True:
        results = (
            _build_histograms(pending)
            .groupBy("site")
            .applyInArrow(clip_site, from_arrow_schema(_CLIP_RESULT_SCHEMA))
        )
        results, metrics = materialize_with_metrics(
            results, unsettled=F.count("to_split")
        )
        exact_results.append(results.where("to_split IS NULL").drop("to_split"))
        if not metrics["unsettled"]:
            return reduce(DataFrame.union, exact_results)
        sites_to_refine = results.where("to_split IS NOT NULL")
        if splits is not None:
            sites_to_refine = splits.join(sites_to_refine).withColumn(
                "to_split", F.concat("split", "to_split")
            )
        splits = Lookup(
            sites_to_refine.selectExpr("site", "to_split AS split"), ["site"]
        )
        pending = splits.join(costs)


def _build_histograms(costs: DataFrame) -> DataFrame:
    """Build a histogram per site, assigning each cost to its coarsest bin not listed in ``split``."""
    log_cost = signed_log(F.col("cost"))
    bin_ids = [
        F.floor(log_cost * bins) * len(BINS_PER_LEVEL) + level
        for level, bins in enumerate(BINS_PER_LEVEL)
    ]
    coarsest_unsplit_bin = F.coalesce(
        *[F.when(~F.array_contains("split", bin_id), bin_id) for bin_id in bin_ids]
    )
    return (
        costs.withColumn("bin", coarsest_unsplit_bin)
        .groupBy("site", "bin", F.expr("if(bin IS NULL, cost, NULL) AS single_amount"))
        .agg(
            F.count("*").alias("count"),
            F.avg("cost").alias("mean"),
            F.var_pop("cost").alias("variance"),
            F.min("cost").alias("low"),
            F.max("cost").alias("high"),
        )
    )


def _sigma_clip_site(bins: pa.Table, num_stddevs: float) -> pa.Table:
    """Sigma-clip one site's histogram. ``to_split`` lists the bins to refine, or is null if the result is exact."""
    bins = bins.sort_by("low")
    count, variance, low, high = (
        bins[name].to_numpy() for name in ("count", "variance", "low", "high")
    )
    mean = bins["mean"].to_numpy().clip(low, high)
    inliers = np.ones(len(bins), bool)
    near_bound = np.zeros(len(bins), bool)
    iterations, is_exact = 0, True
    while True:
        center = np.average(mean[inliers], weights=count[inliers])
        stddev = np.sqrt(
            np.average(
                variance[inliers] + (mean[inliers] - center) ** 2,
                weights=count[inliers],
            )
        )
        threshold = num_stddevs * stddev * ROUNDING_MARGIN
        inside = (center - low <= threshold) & (high - center <= threshold)
        outside = (center - high > threshold) | (low - center > threshold)
        spans_bound = inliers & ~inside & ~outside & (low < high)
        is_exact = is_exact and not spans_bound.any()
        # A bin that spans a bound is kept or dropped based on its mean. This shifts later bounds slightly,
        # so the bins adjacent to those are also split, which usually saves a pass.
        near_bound |= spans_bound
        for index in np.searchsorted(high, [center - threshold, center + threshold]):
            near_bound[max(index - 1, 0) : index + 2] = True
        outliers = inliers & (np.abs(mean - center) > threshold)
        if not outliers.any():
            break
        inliers &= ~outliers
        iterations += 1

    result = {
        "site": bins["site"][0].as_py(),
        "kept_count": count[inliers].sum(),
        "removed_count": count[~inliers].sum(),
        "round_count": iterations,
        "mean_cost": center,
        "min_cost": low[inliers][0],
        "max_cost": high[inliers][-1],
        "to_split": (
            None
            if is_exact
            else bins["bin"].filter(near_bound & (low < high)).to_pylist()
        ),
    }
    return pa.Table.from_pylist([result], _CLIP_RESULT_SCHEMA)


def cost_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's cost baseline by iteratively removing outliers."""
    return compute_clipped_cost_baseline(read_orders(spark, data_dir))
