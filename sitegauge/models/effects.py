"""Decomposition of lead times into site and month fixed effects."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.operators.facts import filter_has_site_and_month, build_order_facts
from sitegauge.operators.measures import with_month_label
from sitegauge.sources.tables import read_orders
from sitegauge.storage import checkpoint_with_metrics

# The fit has converged when no month's mean residual, in days, exceeds this tolerance.
TOLERANCE_DAYS = 1e-10

# Maximum number of months for which the coefficient matrix is built explicitly; its size grows quadratically.
MONTHS_AT_ONCE = 500


def site_month_effects(orders: DataFrame) -> DataFrame:
    """Return the mean lead time per site and month, with its least-squares fit as site effect plus month effect.

    Given the month effects, each site effect is a weighted mean. This reduces the system to one equation per
    calendar month, solved by conjugate gradients. The coefficient matrix is built once from site-month aggregates.
    If there are too many months, the solver runs matrix-free and aggregates one value per month in each iteration.
    """
    cells, metrics = checkpoint_with_metrics(
        filter_has_site_and_month(build_order_facts(orders))
        .filter("completed_ts >= created_ts")
        .groupBy("site", "month")
        .agg(
            F.count("*").alias("order_count"), F.avg("lead_days").alias("avg_lead_days")
        )
        .withColumn("month_no", F.expr("year(month) * 12 + month(month)")),
        longest=F.max("avg_lead_days"),
    )
    month_counts = sorted(cells.groupBy("month_no").sum("order_count").collect())
    site_window = Window.partitionBy("site")

    def lookup_by_month(values: np.ndarray) -> Column:
        entries = ", ".join(
            f"{month}, {value:.17g}D" for (month, _), value in zip(month_counts, values)
        )
        return F.expr(f"map({entries})[month_no]") if entries else F.lit(0.0)

    def site_mean(value: Column) -> Column:
        return F.sum(value * F.col("order_count")).over(site_window) / F.sum(
            "order_count"
        ).over(site_window)

    def sum_residuals_by_month(value: Column) -> np.ndarray:
        """Subtract the site means from ``value`` and return the order-weighted sum per month."""
        residuals = cells.select(
            "month_no",
            ((value - site_mean(value)) * F.col("order_count")).alias("rest"),
        )
        return np.array(
            [
                total
                for _, total in sorted(
                    residuals.groupBy("month_no").sum("rest").collect()
                )
            ]
        )

    def distributed_matvec(values: np.ndarray) -> np.ndarray:
        return sum_residuals_by_month(lookup_by_month(values))

    actual = F.col("avg_lead_days")
    effects = _solve_conjugate_gradient(
        (
            _build_month_coefficient_matrix(
                cells, [month for month, _ in month_counts]
            ).dot
            if len(month_counts) <= MONTHS_AT_ONCE
            else distributed_matvec
        ),
        sum_residuals_by_month(actual),
        np.array([weight for _, weight in month_counts], float),
        TOLERANCE_DAYS * max(1.0, (metrics["longest"] or 0) / 1000),
    )
    expected = lookup_by_month(effects) + site_mean(actual - lookup_by_month(effects))
    return with_month_label(cells).select(
        "site",
        "year_month",
        "order_count",
        "avg_lead_days",
        F.round(expected, 6).alias("expected_days"),
    )


def _build_month_coefficient_matrix(cells: DataFrame, months: list[int]) -> np.ndarray:
    """Build the coefficient matrix for the sorted ``months``. Months are coupled through their shared sites."""
    shares = cells.selectExpr(
        "site",
        "month_no AS other_month",
        "order_count / sum(order_count) OVER (PARTITION BY site) AS share",
    )
    pairs = (
        cells.join(shares, "site")
        .filter("month_no < other_month")
        .groupBy("month_no", "other_month")
    )
    earlier, later, weights = map(
        np.asarray, pairs.agg(F.expr("sum(order_count * share)")).toArrow().columns
    )
    adjacency = np.zeros((len(months), len(months)))
    adjacency[np.searchsorted(months, earlier), np.searchsorted(months, later)] = (
        weights
    )
    adjacency += adjacency.T
    return np.diag(adjacency.sum(axis=1)) - adjacency


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    weights: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve the consistent, positive semi-definite system ``matvec(x) = rhs``, preconditioned by ``weights``."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / weights
    for _ in range(10 * len(rhs) + 10):
        if np.all(np.abs(residual / weights) <= tolerance):
            return solution
        product = matvec(direction)
        squared_norm = residual @ (residual / weights)
        step = squared_norm / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = (
            residual / weights
            + direction * (residual @ (residual / weights)) / squared_norm
        )
    raise ArithmeticError("The month effects did not converge")


def site_month_effects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected lead time per site and month from the site and month effects."""
    return site_month_effects(read_orders(spark, data_dir))
