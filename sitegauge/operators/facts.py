"""Fact tables that extend raw orders and lots with the typed columns used by reports."""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sitegauge.functions.dates import (
    elapsed_days,
    month_start,
    parse_time,
    parse_time_strict,
    reject_malformed,
    time_literal,
)
from sitegauge.functions.numbers import is_finite, to_cents


# Every operator in a column expression is a JVM call, so expressions shared by all jobs are cached.
@cache
def _parse_time_column(column: str, strict: bool) -> Column:
    return (
        parse_time_strict(F.col(column), column)
        if strict
        else parse_time(F.col(column))
    )


@cache
def _build_malformed_check(column: str) -> Column:
    return reject_malformed(F.col(column), column).cast("boolean")


@cache
def _build_derived_columns() -> dict[str, Column]:
    return {
        "cents": to_cents(F.col("cost")),
        "lead_days": elapsed_days(F.col("created_ts"), F.col("completed_ts")),
    }


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def as_timestamp(df: DataFrame, column: str, strict: bool = False) -> Column:
    """Convert ``column`` to ``timestamp_ntz``, parsing strings and casting other types."""
    return (
        _parse_time_column(column, strict)
        if _is_string_column(df, column)
        else F.col(column).cast("timestamp_ntz")
    )


def with_timestamp(
    df: DataFrame, column: str, output_column: str, strict: bool = False
) -> DataFrame:
    """Add ``column`` as the timestamp ``output_column``, parsed once per row.

    Catalyst inlines a projected expression into every filter on it, which would parse the same string two
    or three times. It does not push those filters through a generator, hence the one-element ``explode``.
    """
    return df.withColumn(
        output_column, F.explode(F.array(as_timestamp(df, column, strict)))
    )


def prefilter_before(df: DataFrame, column: str, end: datetime) -> DataFrame:
    """Keep rows with ``column`` before ``end``, using predicate pushdown. Some malformed values may also pass."""
    return df.filter(F.col(column) < _build_time_bound(df, column, end))


def prefilter_since(df: DataFrame, column: str, start: datetime) -> DataFrame:
    """Like :func:`prefilter_before`, but keep rows at or after ``start``."""
    return df.filter(F.col(column) >= _build_time_bound(df, column, start))


def _build_time_bound(df: DataFrame, column: str, bound: datetime) -> Column:
    """Return ``bound`` as a literal that can be compared with ``column``.

    Date strings sort chronologically, and the date-only form sorts first among the representations of midnight.
    """
    return (
        F.lit(bound.isoformat(" ").removesuffix(" 00:00:00"))
        if _is_string_column(df, column)
        else time_literal(bound)
    )


def build_order_creation_facts(orders: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``created_ts``, its ``month`` and ``cents`` to orders, for reports that ignore completion."""
    facts = with_timestamp(orders, "created_at", "created_ts", strict)
    return facts.withColumns(
        {
            "month": month_start(F.col("created_ts")),
            "cents": _build_derived_columns()["cents"],
        }
    )


def build_order_facts(orders: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``created_ts``, its ``month``, ``completed_ts``, ``lead_days`` and ``cents`` to orders.

    An order with a malformed completion date is treated as open. A malformed creation date becomes null, or fails
    the job if ``strict``.
    """
    facts = with_timestamp(
        build_order_creation_facts(orders, strict), "completed_at", "completed_ts"
    )
    return facts.withColumn("lead_days", _build_derived_columns()["lead_days"])


def build_lot_facts(lots: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``start_ts`` and its ``month`` to production lots."""
    return with_timestamp(lots, "start_date", "start_ts", strict).withColumn(
        "month", month_start(F.col("start_ts"))
    )


def filter_has_site(
    df: DataFrame, start_column: str, strict: bool = False
) -> DataFrame:
    """Keep rows with a non-null site. If ``strict``, a malformed start date fails the job even on a dropped row."""
    condition = F.col("site").isNotNull()
    if strict and _is_string_column(df, start_column):
        condition = condition | _build_malformed_check(start_column)
    return df.filter(condition)


def filter_has_site_and_month(facts: DataFrame) -> DataFrame:
    """Keep facts with a non-null site and month."""
    return facts.filter("site IS NOT NULL AND month IS NOT NULL")


def build_order_lifetimes(orders: DataFrame) -> DataFrame:
    """Return facts for orders with a site and creation time, excluding those completed before creation."""
    return filter_has_site_and_month(build_order_facts(orders)).filter(
        "completed_ts IS NULL OR completed_ts >= created_ts"
    )


def filter_priced_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with a non-null site and a finite cost."""
    return orders.filter(F.col("site").isNotNull() & is_finite(F.col("cost")))
