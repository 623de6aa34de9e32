"""Order backlog over time.

Each order is modeled as a creation event and a completion event. Backlog is the running total of those events,
which avoids exploding orders into daily rows or self-joining overlapping orders.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.functions.dates import elapsed_days, time_literal
from sitegauge.functions.numbers import CENT_PARTS, split_cents, from_cents
from sitegauge.operators.facts import (
    filter_has_site_and_month,
    build_lot_facts,
    build_order_facts,
    build_order_lifetimes,
)
from sitegauge.operators.lookup import Lookup
from sitegauge.operators.ordered import with_running_aggregates, total
from sitegauge.sources.tables import EXTRACTED_AT, read_orders, read_orders_and_lots

AGE_BAND_EXPR = """CASE WHEN age_days < 30 THEN '0-29'
                   WHEN age_days < 60 THEN '30-59'
                   WHEN age_days < 120 THEN '60-119'
                   WHEN age_days < 365 THEN '120-364'
                   ELSE '365+' END"""


def compute_daily_backlog(
    orders: DataFrame, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Compute each site's end-of-day backlog, from its first order through the day before ``as_of``."""
    last_day = f"DATE '{(as_of - timedelta(days=1)).date()}'"
    events_expr = "stack(2, date(created_ts), 1, date(completed_ts), -1) AS (day, step)"
    daily_deltas = (
        build_order_lifetimes(orders)
        .selectExpr("site", "cents", events_expr)
        .filter(f"day <= {last_day}")
        .groupBy("site", "day")
        .agg(
            F.expr("count_if(step = 1) AS opened"),
            F.expr("count_if(step = -1) AS closed"),
            F.expr("sum(if(cents IS NULL, 0, step)) AS priced"),
            *[
                F.sum(part).alias(name)
                for name, part in split_cents(F.expr("step * cents")).items()
            ],
        )
    )
    daily_window = Window.partitionBy("site").orderBy("day")
    open_cents = sum(F.sum(part).over(daily_window) for part in CENT_PARTS)
    running_totals = daily_deltas.withColumns(
        {
            "open_count": F.sum(F.col("opened") - F.col("closed")).over(daily_window),
            "open_cost": from_cents(
                F.when(F.sum("priced").over(daily_window) > 0, open_cents)
            ),
            "next_busy_day": F.lead("day").over(daily_window),
        }
    )
    gap_days_expr = f"datediff(coalesce(next_busy_day - 1, {last_day}), day)"
    return running_totals.selectExpr(
        "*", f"explode(sequence(0, {gap_days_expr})) AS days_later"
    ).selectExpr(
        "site",
        "day + days_later AS report_date",
        "if(days_later = 0, opened, 0) AS opened",
        "if(days_later = 0, closed, 0) AS closed",
        "open_count",
        "open_cost",
    )


def compute_open_order_aging(
    orders: DataFrame, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Aggregate the orders still open at ``as_of`` by site and age band."""
    as_of_ts = time_literal(as_of)
    is_open = (F.col("created_ts") < as_of_ts) & (
        F.coalesce("completed_ts", as_of_ts) >= as_of_ts
    )
    return (
        filter_has_site_and_month(build_order_facts(orders))
        .filter(is_open)
        .withColumn("age_days", elapsed_days(F.col("created_ts"), as_of_ts))
        .groupBy("site", F.expr(AGE_BAND_EXPR).alias("age_band"))
        .agg(
            F.count("*").alias("open_count"),
            from_cents(F.sum("cents")).alias("open_cost"),
            F.max("age_days").alias("max_age_days"),
        )
        .selectExpr(
            "*", "open_count / sum(open_count) OVER (PARTITION BY site) AS open_share"
        )
    )


def compute_workload_context(
    orders: DataFrame, lots: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Enrich each order with its site's backlog at creation and the lots started in the prior ``lookback_days``."""
    facts = build_order_lifetimes(orders)
    # Zero-duration orders never count toward another order's backlog.
    order_events = facts.withColumn(
        "lasts", F.expr("int(NOT completed_ts <=> created_ts)")
    ).selectExpr(
        "site",
        "stack(2, created_ts, 1, lasts, 0, completed_ts, 0, 0, lasts) AS (moment, arrivals, opens, closes)",
    )
    lot_events = filter_has_site_and_month(build_lot_facts(lots)).selectExpr(
        "site",
        f"stack(2, start_ts, 1, start_ts + INTERVAL {lookback_days} DAYS, -1) AS (moment, lots)",
    )
    keys, order_by = ["site"], ["moment"]
    timeline = (
        order_events.unionByName(lot_events, allowMissingColumns=True)
        .filter("moment IS NOT NULL")
        .groupBy(*keys, *order_by)
        .agg(
            *[
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("arrivals", "opens", "closes", "lots")
            ]
        )
    )
    preceding_aggs = {
        "open_before": total(F.col("opens") - F.col("closes")),
        "recent_lots": total("lots"),
    }
    workload = (
        with_running_aggregates(timeline, keys, order_by, before=preceding_aggs)
        .filter("arrivals > 0")
        .selectExpr(
            "site",
            "moment AS created_ts",
            "open_before - closes AS open_ahead",
            "recent_lots",
        )
    )
    created_orders = facts.select(
        "order_id", "site", "created_at", "created_ts", "lead_days"
    )
    joined = Lookup(workload, ["site", "created_ts"]).join(created_orders)
    return joined.select(
        "order_id", "site", "created_at", "open_ahead", "recent_lots", "lead_days"
    )


def daily_backlog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the end-of-day count and cost of open orders per site."""
    return compute_daily_backlog(read_orders(spark, data_dir))


def open_order_aging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orders still open at the reporting date by site and age band."""
    return compute_open_order_aging(read_orders(spark, data_dir))


def workload_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its site's backlog and production load at creation time."""
    return compute_workload_context(*read_orders_and_lots(spark, data_dir))
