"""KPIs at other time grains, and comparisons across months and sites.

Facts are pre-aggregated by site and period, so windows and joins run only on the aggregated rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.functions.dates import month_label, month_start
from sitegauge.functions.numbers import from_cents, ratio_or_zero
from sitegauge.operators.facts import filter_has_site_and_month, build_order_facts
from sitegauge.operators.measures import (
    build_kpi_columns,
    build_kpi_terms,
    build_order_terms,
    sum_by_site_month,
    sum_terms,
)
from sitegauge.plans.mart import with_headcount
from sitegauge.sources.tables import read_orders, read_orders_and_lots, read_tables


def compute_kpi_rollup(
    orders: DataFrame, lots: DataFrame, staff: DataFrame
) -> DataFrame:
    """Compute unrounded KPIs by month, quarter, year and ``all``, per site and company-wide (null site)."""
    monthly = sum_by_site_month(
        filter_has_site_and_month(build_kpi_terms(orders, lots))
    )
    year_expr = "left(year_month, 4)"
    periods_expr = f"array(year_month, concat({year_expr}, '-Q', quarter(month)), {year_expr}, 'all')"
    exploded = monthly.withColumn("period", F.expr(f"explode({periods_expr})"))
    exploded = exploded.withColumn("site", F.expr("explode(array(site, NULL))"))
    kpis = sum_terms(exploded, "site", "period").select(
        "site", "period", *build_kpi_columns(rounded=False)
    )
    company_headcount = staff.agg(F.count("site")).scalar()
    return with_headcount(kpis, staff).withColumn(
        "employee_count",
        F.when(F.col("site").isNull(), company_headcount).otherwise(
            F.col("employee_count")
        ),
    )


def compute_weekly_kpis(orders: DataFrame, lots: DataFrame) -> DataFrame:
    """Compute KPIs per site and ISO week (Monday to Sunday)."""
    week_start = F.expr("trunc(date(start_ts), 'week') AS week_start")
    iso_week = F.expr(
        "printf('%04d-W%02d', extract(YEAROFWEEK FROM week_start), weekofyear(week_start))"
    )
    weekly = sum_terms(
        filter_has_site_and_month(build_kpi_terms(orders, lots)), "site", week_start
    )
    return weekly.select(
        "site", "week_start", iso_week.alias("iso_week"), *build_kpi_columns()
    )


def compute_kpi_trends(orders: DataFrame) -> DataFrame:
    """Compute gap-filled monthly trends per site: volume changes, rolling 3-month completion rate and YTD cost."""
    monthly_window = Window.partitionBy("site").orderBy("month")
    terms = ("orders_count", "completed_count", "cost_cents")
    monthly = (
        sum_terms(filter_has_site_and_month(build_order_terms(orders)), "site", "month")
        .withColumn(
            "last_quiet_month", F.add_months(F.lead("month").over(monthly_window), -1)
        )
        .selectExpr(
            "*",
            "posexplode(sequence(0, coalesce(int(months_between(last_quiet_month, month)), 0)))",
        )
        .selectExpr(
            "site",
            "add_months(month, pos) AS month",
            *[f"if(pos = 0, {term}, 0) AS {term}" for term in terms],
        )
    )
    rolling_3m_window = monthly_window.rowsBetween(-2, 0)
    ytd_window = Window.partitionBy("site", F.year("month")).orderBy("month")
    completion_rate = ratio_or_zero(
        F.sum("completed_count").over(rolling_3m_window),
        F.sum("orders_count").over(rolling_3m_window),
    )
    return monthly.select(
        "site",
        month_label(F.col("month")).alias("year_month"),
        *build_kpi_columns(["orders_count", "cost_total"]),
        (F.col("orders_count") - F.lag("orders_count").over(monthly_window)).alias(
            "orders_change"
        ),
        F.try_divide(
            "orders_count", F.lag("orders_count", 12).over(monthly_window)
        ).alias("orders_yoy_ratio"),
        completion_rate.alias("completion_rate_3m"),
        from_cents(F.sum("cost_cents").over(ytd_window)).alias("cost_ytd"),
    )


def rank_sites(orders: DataFrame) -> DataFrame:
    """Rank sites within each month by volume, completion rate and lead time; ties share a rank."""
    monthly = sum_by_site_month(
        filter_has_site_and_month(build_order_terms(orders))
    ).filter("orders_count > 0")
    monthly = monthly.selectExpr(
        "site",
        "month",
        "year_month",
        "orders_count",
        "orders_count / sum(orders_count) OVER (PARTITION BY month) AS orders_share",
        "completed_count / orders_count AS completion_rate",
        "try_divide(lead_sum, lead_count) AS avg_lead_days",
    )
    rank_window = Window.partitionBy("month")
    lead_rank = F.rank().over(rank_window.orderBy(F.asc_nulls_last("avg_lead_days")))
    ranked = monthly.withColumns(
        {
            "volume_rank": F.rank().over(rank_window.orderBy(F.desc("orders_count"))),
            "completion_rank": F.rank().over(
                rank_window.orderBy(F.desc("completion_rate"))
            ),
            "lead_rank": F.when(F.col("avg_lead_days").isNotNull(), lead_rank),
        }
    )
    previous_rank = F.lag(F.struct("month", "completion_rank")).over(
        Window.partitionBy("site").orderBy("month")
    )
    rank_gain_expr = "if(add_months(previous.month, 1) = month, previous.completion_rank - completion_rank, NULL)"
    return (
        ranked.withColumn("previous", previous_rank)
        .withColumn("rank_gain", F.expr(rank_gain_expr))
        .drop("month", "previous")
    )


def compute_staff_productivity(
    orders: DataFrame, lots: DataFrame, staff: DataFrame
) -> DataFrame:
    """Compute orders, lots and cost per employee by site and year, and workload relative to the company average."""
    yearly = sum_terms(
        filter_has_site_and_month(build_kpi_terms(orders, lots)),
        "site",
        F.year("month").alias("report_year"),
    )
    year_window = "OVER (PARTITION BY report_year)"
    company_load_expr = f"try_divide(sum(if(employee_count > 0, orders_count, 0)) {year_window}, sum(employee_count) {year_window})"
    return with_headcount(yearly, staff).selectExpr(
        "site",
        "report_year",
        "orders_count",
        "production_count",
        "employee_count",
        "try_divide(orders_count, employee_count) AS orders_per_employee",
        "try_divide(production_count, employee_count) AS lots_per_employee",
        "try_divide(cost_cents / 100, employee_count) AS cost_per_employee",
        f"try_divide(try_divide(orders_count, employee_count), {company_load_expr}) AS load_index",
    )


def compute_monthly_throughput(orders: DataFrame) -> DataFrame:
    """Compare orders created and completed per site and month, counting completions by completion month."""
    event_months = F.array("month", month_start(F.col("completed_ts")))
    events = build_order_facts(orders).select(
        "site",
        "cents",
        "lead_days",
        F.posexplode(event_months).alias("is_end", "month"),
    )
    return (
        filter_has_site_and_month(events)
        .groupBy("site", "month")
        .agg(
            F.expr("count_if(is_end = 0) AS created_count"),
            F.expr("count_if(is_end = 1) AS completed_count"),
            F.expr("count_if(is_end = 0) - count_if(is_end = 1) AS net_inflow"),
            from_cents(F.expr("sum(if(is_end = 1, cents, NULL))")).alias(
                "completed_cost"
            ),
            F.expr("avg(if(is_end = 1, lead_days, NULL)) AS avg_lead_days"),
        )
        .withColumn("month", month_label(F.col("month")))
        .withColumnRenamed("month", "year_month")
    )


def kpi_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report KPIs with subtotals by month, quarter, year and all time, per site and company-wide."""
    return compute_kpi_rollup(
        *read_tables(spark, data_dir, "work_orders", "production_lots", "staff")
    )


def weekly_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI table at weekly grain for short-term site management."""
    return compute_weekly_kpis(*read_orders_and_lots(spark, data_dir))


def kpi_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly order time series per site, with period-over-period changes."""
    return compute_kpi_trends(read_orders(spark, data_dir))


def site_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites each month by order volume, completion rate and lead time."""
    return rank_sites(read_orders(spark, data_dir))


def staff_productivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders, cost and lots per employee by site and year, compared with the company average."""
    return compute_staff_productivity(
        *read_tables(spark, data_dir, "work_orders", "production_lots", "staff")
    )


def monthly_throughput_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders completed versus orders created in each month."""
    return compute_monthly_throughput(read_orders(spark, data_dir))
