"""KPI definitions shared across all grains and by batch, incremental and streaming jobs.

Each order or lot contributes additive *terms*: counts, and the numerators and denominators of averages.
Terms are partially aggregated before the shuffle, so a skewed site adds no extra cost. The sums can be
rolled up to a coarser grain or corrected by subtraction.
Division and rounding are applied last, in :func:`build_kpi_columns`.
"""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegauge.functions.dates import month_label
from sitegauge.functions.numbers import (
    CENT_PARTS,
    from_cents,
    ratio_or_zero,
    round_half_even,
)
from sitegauge.operators.facts import (
    filter_has_site,
    build_lot_facts,
    build_order_facts,
)

ORDER_TERMS = {
    "order_rows": "1L",
    "orders_count": "bigint(order_id IS NOT NULL)",
    "completed_count": "bigint(completed_ts IS NOT NULL)",
    "lead_sum": "lead_days",
    "lead_count": "bigint(lead_days IS NOT NULL)",
    "cost_cents": "cents",
}
LOT_TERMS = {
    "lot_rows": "1L",
    "production_count": "bigint(prod_id IS NOT NULL)",
    # Some sources store these integers as floating point, with NaN for missing values.
    "percent_sum": "nanvl(double(percent_complete), NULL)",
    "percent_count": "bigint(nanvl(double(percent_complete), NULL) IS NOT NULL)",
    "defects_total": "try_cast(defects AS bigint)",
}
TERMS = (*ORDER_TERMS, *LOT_TERMS)

# KPI name -> (numerator, denominator, decimal places in the output).
RATIO_KPIS = {
    "avg_lead_days": ("lead_sum", "lead_count", 2),
    "avg_percent_complete": ("percent_sum", "percent_count", 2),
    "completion_rate": ("completed_count", "orders_count", 3),
}

ORDER_KPIS = (
    "orders_count",
    "completed_count",
    "avg_lead_days",
    "cost_total",
    "completion_rate",
)
LOT_KPIS = ("avg_percent_complete", "defects_total", "production_count")
KPIS = (
    "orders_count",
    "completed_count",
    "avg_lead_days",
    "cost_total",
    *LOT_KPIS,
    "completion_rate",
)

_DOUBLE_COLUMNS = {"cost_cents", "cost_total", "percent_sum", *CENT_PARTS, *RATIO_KPIS}


def build_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema fragment for the given terms and KPIs, ignoring duplicate names."""
    return ", ".join(
        f"{name} {'double' if name in _DOUBLE_COLUMNS else 'bigint'}"
        for name in dict.fromkeys(names)
    )


def build_order_terms(
    orders: DataFrame, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each order's terms, with its id, ``site``, ``start_ts``, ``month`` and the ``keep`` columns."""
    term_exprs = [f"{expr} AS {name}" for name, expr in ORDER_TERMS.items()]
    return build_order_facts(orders, strict).selectExpr(
        *keep, "order_id", "site", "created_ts AS start_ts", "month", *term_exprs
    )


def build_lot_terms(
    lots: DataFrame, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each lot's terms, with its id, ``site``, ``start_ts``, ``month`` and the ``keep`` columns."""
    term_exprs = [f"{expr} AS {name}" for name, expr in LOT_TERMS.items()]
    return build_lot_facts(lots, strict).selectExpr(
        *keep, "prod_id", "site", "start_ts", "month", *term_exprs
    )


def build_kpi_terms(
    orders: DataFrame, lots: DataFrame, strict: bool = False
) -> DataFrame:
    """Union the order and lot terms. Aggregating the union replaces a full outer join and needs only one shuffle."""
    return build_order_terms(orders, strict).unionByName(
        build_lot_terms(lots, strict), allowMissingColumns=True
    )


def build_term_aggregates(terms: DataFrame) -> list[Column]:
    """Return a sum aggregate for each term column in ``terms``, with null sums replaced by 0."""
    return [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in TERMS
        if name in terms.columns
    ]


def sum_terms(terms: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum row-level or pre-aggregated terms by ``keys``."""
    return terms.groupBy(*keys).agg(*build_term_aggregates(terms))


def with_month_label(df: DataFrame) -> DataFrame:
    """Add ``year_month``, the label for ``month``. It is cheaper to group by the date and format it afterwards."""
    return df.withColumn("year_month", month_label(F.col("month")))


def sum_by_site_month(terms: DataFrame) -> DataFrame:
    """Sum terms by ``site`` and ``month``, and add the ``year_month`` label."""
    return with_month_label(sum_terms(terms, "site", "month"))


def compute_site_month_sums(
    orders: DataFrame, lots: DataFrame, strict: bool = False
) -> DataFrame:
    """Sum terms by site and month. Rows without a site are dropped; undated rows are grouped under ``NaT``."""
    orders = filter_has_site(orders, "created_at", strict)
    lots = filter_has_site(lots, "start_date", strict)
    return sum_by_site_month(build_kpi_terms(orders, lots, strict))


@cache
def _build_kpi_column(name: str, rounded: bool) -> Column:
    if name == "cost_total":
        return from_cents(F.col("cost_cents")).alias(name)
    if name not in RATIO_KPIS:
        return F.col(name)
    numerator, denominator, decimals = RATIO_KPIS[name]
    ratio = ratio_or_zero(numerator, denominator)
    return (round_half_even(ratio, decimals) if rounded else ratio).alias(name)


def build_kpi_columns(
    names: Sequence[str] = KPIS, rounded: bool = True
) -> list[Column]:
    """Return expressions that compute the given KPIs from summed terms. Undefined KPIs default to 0."""
    return [_build_kpi_column(name, rounded) for name in names]
