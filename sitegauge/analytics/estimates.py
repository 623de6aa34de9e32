"""Approximate metrics from sketches and samples, trading a small, known error for speed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.dates import month_label
from sitegauge.operators.facts import (
    build_order_creation_facts,
    filter_has_site_and_month,
    build_order_facts,
)
from sitegauge.operators.sampling import exact_sample, fraction_size_expr
from sitegauge.sinks.files import write_and_read_back
from sitegauge.sources.tables import read_orders
from sitegauge.storage import new_scratch_path

# KLL sketch size parameter; at this size the quantile rank error is below 0.05%.
QUANTILE_SKETCH_SIZE = 8_192

# Quantile sketches are merged in stages, in batches of at most this many per-task sketches per site.
SKETCHES_PER_MERGE = 1_000

# 2**14 HyperLogLog buckets: at most 16 KB per sketch and a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def estimate_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate cost and lead time percentiles with KLL sketches, per site and company-wide (null site)."""
    measures = {
        "cost": "if(cents IS NULL, NULL, cost)",
        "lead_days": "double(lead_days)",
    }
    sketch_aggs = [
        F.kll_sketch_agg_double(F.expr(expr), QUANTILE_SKETCH_SIZE).alias(name)
        for name, expr in measures.items()
    ]
    merge_aggs = [
        F.kll_merge_agg_double(name, QUANTILE_SKETCH_SIZE).alias(name)
        for name in measures
    ]
    sketches = (
        build_order_facts(orders.filter("site IS NOT NULL"))
        .withColumn("stage", F.expr(f"spark_partition_id() div {SKETCHES_PER_MERGE}"))
        .groupBy("site", "stage")
        .agg(*sketch_aggs)
        .groupBy("site")
        .agg(*merge_aggs)
        .rollup("site")
        .agg(*merge_aggs)
    )
    estimate_exprs = [
        f"{percent}, kll_sketch_get_quantile_double(sketch, {percent / 100}D)"
        for percent in percentiles
    ]
    return (
        sketches.unpivot("site", list(measures), "measure", "sketch")
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .filter("value_count > 0")
        .selectExpr(
            "*",
            f"stack({len(percentiles)}, {', '.join(estimate_exprs)}) AS (percent, estimate)",
        )
        .select("site", "measure", "percent", "value_count", "estimate")
    )


def build_order_id_sketches(orders: DataFrame) -> DataFrame:
    """Build a row count and HyperLogLog sketch of non-null order IDs per site and month."""
    return (
        filter_has_site_and_month(
            build_order_creation_facts(orders.filter("order_id IS NOT NULL"))
        )
        .groupBy("site", "month")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("order_id", HLL_PRECISION_BITS).alias("sketch"),
        )
        .select(
            "site",
            month_label(F.col("month")).alias("year_month"),
            "row_count",
            "sketch",
        )
    )


def estimate_distinct_orders(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct orders by month, year and ``all``, per site and company-wide."""
    return (
        sketches.withColumn(
            "period", F.expr("explode(array(year_month, left(year_month, 4), 'all'))")
        )
        .withColumn("site", F.expr("explode(array(site, NULL))"))
        .groupBy("site", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def sample_orders(orders: DataFrame, fraction: float = 0.8, seed: int = 1) -> DataFrame:
    """Sample an exact ``fraction`` of order rows, deterministically for a given seed regardless of data layout."""
    return exact_sample(
        orders, fraction_size_expr(fraction), seed, row_id="order_id"
    ).select(*orders.columns)


def sample_stratified_by_site(
    orders: DataFrame,
    downsample_factor: int = 20,
    min_sample_size: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Sample orders per site, with a minimum size for small sites; ``weight`` is the inverse sampling fraction."""
    size_expr = f"least(total, greatest({min_sample_size}, (total + {downsample_factor - 1}) div {downsample_factor}))"
    sample = exact_sample(
        orders.filter("site IS NOT NULL"),
        size_expr,
        seed,
        strata=["site"],
        row_id="order_id",
    )
    return sample.withColumn("weight", F.expr("stratum_rows / sample_size"))


def estimate_kpis_from_sample(sample: DataFrame) -> DataFrame:
    """Estimate each site's completion rate and mean lead time from :func:`sample_stratified_by_site` output."""
    return (
        build_order_facts(sample)
        .groupBy("site", F.col("stratum_rows").alias("row_count"), "sample_size")
        .agg(
            F.expr("count(completed_ts) / count(*) AS completed_share"),
            F.avg("lead_days").alias("avg_lead_days"),
        )
    )


def approximate_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate order cost and lead time percentiles, per site and company-wide."""
    return estimate_quantiles(read_orders(spark, data_dir))


def distinct_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compact sketch per site and month, then estimate distinct orders for every period from them."""
    return estimate_distinct_orders(
        write_and_read_back(
            build_order_id_sketches(read_orders(spark, data_dir)),
            new_scratch_path(spark, "sketches"),
        )
    )


def sample_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of exactly 80% of the orders, without replacement."""
    return sample_orders(read_orders(spark, data_dir))


def kpis_from_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a weighted order sample stratified by site, then estimate completion rate and lead time from it."""
    return estimate_kpis_from_sample(
        write_and_read_back(
            sample_stratified_by_site(read_orders(spark, data_dir)),
            new_scratch_path(spark, "sample"),
        )
    )
