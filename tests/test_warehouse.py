"""Tests for the star schema, change detection between extracts, and reporting edge cases."""

import pytest

from sitegauge.changes.extracts import (
    apply_change_table,
    build_change_table,
    diff_extracts,
)
from sitegauge.plans.series import build_grouped_bar_series
from sitegauge.quality.identifiers import summarize_duplicate_orders
from tests.compare import assert_rows_equal
from tests.made_up import make_df


def test_applying_change_table_to_old_extract_yields_new_extract(spark):
    unchanged_rows = [(1, "A", float("nan")), (1, None, None), (None, "A", 1.0)]
    old_rows = [
        *unchanged_rows,
        (2, "A", 1.0),
        (4, "A", 1.0),
        (5, "A", 1.0),
        (5, "B", 2.0),
        (6, None, float("nan")),
    ]
    new_rows = [
        *unchanged_rows,
        (3, "A", 1.0),
        *[(4, "A", 1.0)] * 3,
        (5, "A", 2.0),
        (5, "B", 1.0),
        (6, "", None),
    ]
    old_df, new_df = [
        make_df(spark, rows, "id bigint, site string, cost double")
        for rows in (old_rows, new_rows)
    ]
    diff_df = diff_extracts(old_df, new_df, "id")
    expected_updates = [
        (4, "U", 1, 3, ""),
        (5, "U", 2, 2, ""),
        (6, "U", 1, 1, "site,cost"),
    ]
    assert_rows_equal(
        diff_df, [(2, "D", 1, 0, None), (3, "I", 0, 1, None), *expected_updates]
    )
    assert_rows_equal(
        apply_change_table(old_df, build_change_table(diff_df, new_df, "id"), "id"),
        new_rows,
    )


def test_bar_series_has_one_row_per_month_with_high_site_cardinality(spark):
    kpis_df = spark.range(10_001).selectExpr(
        "string(id) AS site", "'2024-01' AS year_month", "id AS orders_count"
    )
    assert_rows_equal(
        build_grouped_bar_series(kpis_df, "orders_count").selectExpr("size(bars)"),
        [(10_001,)],
    )


def test_duplicate_excess_cost_preserves_precision_with_large_costs(spark):
    orders_df = make_df(
        spark, [(1, "A", None, None, cost) for cost in (1e18, 12.34)], "work_orders"
    )
    assert_rows_equal(
        summarize_duplicate_orders(orders_df).select("excess_cost"), [(12.34,)]
    )
