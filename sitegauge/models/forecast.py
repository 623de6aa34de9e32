"""Monthly order volume forecasts per site."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.functions.dates import month_label
from sitegauge.operators.facts import (
    build_order_creation_facts,
    filter_has_site_and_month,
)
from sitegauge.sources.tables import read_orders
from sitegauge.storage import checkpoint

# Half-life of the exponential decay applied to past months when estimating a site's level.
HALF_LIFE_MONTHS = 3


def _compute_seasonal_factors(history: DataFrame) -> DataFrame:
    """For each origin, map month of year to the ratio of total volume to its centred 12-month moving average."""
    centered_window = Window.partitionBy("origin").orderBy("age").rangeBetween(-5, 6)
    return (
        history.groupBy("origin", "age", "month")
        .agg(F.sum("volume").alias("volume"))
        .withColumns(
            {
                "usual": F.avg("volume").over(centered_window),
                "months": F.count("*").over(centered_window),
            }
        )
        .filter("months = 12")
        .groupBy("origin", F.month("month").alias("month_of_year"))
        .agg(F.expr("sum(volume) / sum(usual) AS factor"))
        .groupBy("origin")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(month_of_year, factor))) AS factors"
            )
        )
    )


def forecast_order_volume(
    orders: DataFrame, origins: Sequence[str] = ("2025-06", "2025-12"), horizon: int = 6
) -> DataFrame:
    """Forecast the ``horizon`` months after each ``yyyy-MM`` origin, using only orders up to that origin.

    Each forecast is the site's recent deseasonalised level times the month's seasonal factor. Seasonality is
    pooled across sites because most have too little volume to estimate it. ``actual_orders`` is populated for
    months up to the last origin, so earlier origins serve as a backtest.
    """
    volumes = checkpoint(
        filter_has_site_and_month(
            build_order_creation_facts(orders.filter("order_id IS NOT NULL"))
        )
        .groupBy("site", "month")
        .agg(F.count("*").alias("volume"))
    )
    origin_months = ", ".join(f"DATE '{origin}-01'" for origin in sorted(set(origins)))
    history = (
        volumes.selectExpr("*", f"explode(array({origin_months})) AS origin")
        .filter("month <= origin")
        .withColumn("age", F.expr("int(months_between(origin, month))"))
    )

    def weight_sql(age: str) -> str:
        return f"pow(0.5, {age} / {HALF_LIFE_MONTHS})"

    def factor_sql(month: str) -> str:
        return f"coalesce(factors[month({month})], 1)"

    # Expected weighted volume at level 1, summed over all months since the site's first, including empty ones.
    exposure = f"reduce(sequence(0, oldest), 0D, (sum, n) -> sum + {weight_sql('n')} * {factor_sql('add_months(origin, -n)')})"
    return (
        history.groupBy("origin", "site")
        .agg(
            F.expr(f"sum(volume * {weight_sql('age')}) AS weighted"),
            F.max("age").alias("oldest"),
        )
        # Small enough to broadcast: one row of twelve factors per origin.
        .join(F.broadcast(_compute_seasonal_factors(history)), "origin", "left")
        .selectExpr(
            "*",
            f"weighted / {exposure} AS level",
            f"explode(sequence(1, {horizon})) AS ahead",
        )
        .withColumn("month", F.add_months("origin", "ahead"))
        .join(volumes, ["site", "month"], "left")
        .select(
            month_label(F.col("origin")).alias("origin"),
            "site",
            month_label(F.col("month")).alias("year_month"),
            F.expr(
                f"if(month <= DATE '{max(origins)}-01', coalesce(volume, 0), NULL) AS actual_orders"
            ),
            F.expr(f"level * {factor_sql('month')} AS forecast_orders"),
        )
    )


def order_volume_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's order volume six months ahead, with a backtest on the last six months."""
    return forecast_order_volume(read_orders(spark, data_dir))
