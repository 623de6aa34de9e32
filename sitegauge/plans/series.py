"""Data series for the two dashboard charts: completion rate and order volume by site and month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.functions.dates import MISSING_MONTH_LABEL
from sitegauge.operators.measures import build_kpi_columns, compute_site_month_sums
from sitegauge.sinks.files import write_and_read_back
from sitegauge.sources.tables import read_orders_and_lots
from sitegauge.storage import checkpoint, new_scratch_path


def select_chart_points(kpis: DataFrame, *columns: str) -> DataFrame:
    """Select ``site``, ``year_month_date`` and ``columns``, excluding KPI rows with a missing month."""
    month_expr = "try_cast(concat(year_month, '-01') AS date) AS year_month_date"
    return kpis.filter(F.col("year_month") != MISSING_MONTH_LABEL).selectExpr(
        "site", month_expr, *columns
    )


def build_site_series(kpis: DataFrame, measure: str) -> DataFrame:
    """Return one row per site with a ``points`` array in date order, at most one point per calendar month."""
    points = F.sort_array(F.collect_list(F.struct("year_month_date", measure)))
    return (
        select_chart_points(kpis, measure).groupBy("site").agg(points.alias("points"))
    )


def explode_series(series: DataFrame) -> DataFrame:
    """Explode the output of :func:`build_site_series` to one row per point, numbered from 1 within each site."""
    return series.selectExpr("site", "posexplode(points)").selectExpr(
        "site", "pos + 1 AS point_no", "col.*"
    )


def build_grouped_bar_series(kpis: DataFrame, measure: str) -> DataFrame:
    """Return one row per month with a bar for every site. ``measure`` is null where a site has no data.

    Sites are numbered in code point order, so a site has the same position in every month.
    """
    points = checkpoint(select_chart_points(kpis, measure))
    months = points.agg(F.collect_set("year_month_date")).scalar()
    sites = points.select("site").distinct().withColumn("months", months)
    return (
        sites.select("site", F.explode("months").alias("year_month_date"))
        .join(points, ["site", "year_month_date"], "left")
        .withColumn(
            "site_no",
            F.row_number().over(Window.partitionBy("year_month_date").orderBy("site")),
        )
        .groupBy("year_month_date")
        .agg(
            F.sort_array(F.collect_list(F.struct("site", "site_no", measure))).alias(
                "bars"
            )
        )
    )


def _compute_monthly_measure(
    spark: SparkSession, data_dir: str, measure: str
) -> DataFrame:
    sums = compute_site_month_sums(*read_orders_and_lots(spark, data_dir))
    return sums.select("site", "year_month", *build_kpi_columns([measure]))


def completion_rate_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the line chart data (one monthly completion rate series per site) and return one row per point."""
    series = build_site_series(
        _compute_monthly_measure(spark, data_dir, "completion_rate"), "completion_rate"
    )
    return explode_series(
        write_and_read_back(series, new_scratch_path(spark, "completion-rate"))
    )


def order_volume_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the grouped bar chart data (monthly order counts for all sites) and return one row per bar."""
    series = build_grouped_bar_series(
        _compute_monthly_measure(spark, data_dir, "orders_count"), "orders_count"
    )
    return write_and_read_back(
        series, new_scratch_path(spark, "order-volume")
    ).selectExpr("year_month_date", "inline(bars)")
