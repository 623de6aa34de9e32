"""Test the KPI mart and data quality checks against hand-calculated results."""

import logging
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sitegauge.plans.mart import (
    build_base_mart,
    build_kpi_mart,
    kpi_mart_job,
    compute_monthly_kpis,
    with_optional_reference_counts,
)
from sitegauge.quality.checks import log_findings, quality_report
from sitegauge.quality.reconciliation import reconcile_mart
from tests.compare import assert_rows_equal, get_physical_plan, to_sorted_tuples
from tests.made_up import make_df, write_tables

ORDERS = [
    (1, "A", "2024-01-05", "2024-01-15", 100.10),
    (2, "A", "2024-01-31", "2024-03-01", 200.20),
    (3, "A", "2024-01-20", None, None),
    (3, "A", "2024-02-01", "garbage", -5.0),
    (None, "B", "2024-01-10", "2024-01-12", 50.0),
    (None, None, "2024-01-10", None, 70.0),
    (6, "B", "2024-02-10", "2024-02-09", None),
    (7, "B", None, "2024-02-01", 10.0),
]
LOTS = [
    (1, "A", "2024-01-03", 0, 0),
    (2, "A", "2024-01-09", 100, 2),
    (3, "C", "2024-03-01", 101, 1),
    (4, "C", "2024-03-02", -1, None),
    (5, "C", "2024-04-01", None, None),
]
STAFF = [(1, "a", "A"), (1, "a", "A"), (None, "b", "B"), (4, "c", "Z"), (5, "d", None)]
SUPPLIERS = [(1, "x"), (1, "x"), (None, None)]


@pytest.fixture
def tables(spark):
    table_names = ("work_orders", "production_lots", "staff", "supplier_list")
    return [
        make_df(spark, rows, name)
        for rows, name in zip((ORDERS, LOTS, STAFF, SUPPLIERS), table_names)
    ]


def test_kpi_mart_handles_edge_cases(tables):
    now = datetime(2026, 1, 2, 3, 4, 5, 678901)
    assert to_sorted_tuples(build_kpi_mart(*tables, run_time=now)) == [
        (
            "A",
            "2024-01",
            3,
            2,
            20.0,
            300.3,
            50.0,
            2,
            2,
            0.667,
            date(2024, 1, 1),
            now,
            2,
            3,
        ),
        ("A", "2024-02", 1, 0, 0.0, -5.0, 0.0, 0, 0, 0.0, date(2024, 2, 1), now, 2, 3),
        ("B", "2024-01", 0, 1, 2.0, 50.0, 0.0, 0, 0, 0.0, date(2024, 1, 1), now, 1, 3),
        ("B", "2024-02", 1, 1, -1.0, 0.0, 0.0, 0, 0, 1.0, date(2024, 2, 1), now, 1, 3),
        ("B", "NaT", 1, 1, 0.0, 10.0, 0.0, 0, 0, 1.0, None, now, 1, 3),
        ("C", "2024-03", 0, 0, 0.0, 0.0, 50.0, 1, 2, 0.0, date(2024, 3, 1), now, 0, 3),
        ("C", "2024-04", 0, 0, 0.0, 0.0, 0.0, 0, 1, 0.0, date(2024, 4, 1), now, 0, 3),
    ]


def test_monthly_kpis_match_published_values(spark):
    # Per site: orders, completed orders, their total lead days, total cost, lots, their total progress, defects.
    site_totals = {
        "tie to even, down": (11, 8, 629, 108401.6, 3, 213, 2),
        "tie to even, up": (12, 8, 547, 119478.29, 4, 201, 5),
        "tie in progress": (6, 5, 351, 63705.23, 8, 313, 8),
        "endless fraction": (6, 5, 391, 58254.44, 6, 229, 4),
        "without lots": (4, 3, 223, 36153.13, 0, 0, 0),
    }
    orders = []
    lots = []
    start_date = date(2024, 3, 1)
    for site, (
        order_count,
        completed_count,
        lead_days,
        cost,
        lot_count,
        progress,
        defects,
    ) in site_totals.items():
        for n in range(order_count):
            completed_at = (
                str(start_date + timedelta(days=0 if n else lead_days))
                if n < completed_count
                else None
            )
            orders.append((n, site, str(start_date), completed_at, 0.0 if n else cost))
        lots += [
            (n, site, str(start_date), 0 if n else progress, 0 if n else defects)
            for n in range(lot_count)
        ]

    kpis = compute_monthly_kpis(
        make_df(spark, orders, "work_orders"), make_df(spark, lots, "production_lots")
    )
    assert to_sorted_tuples(kpis.drop("year_month")) == [
        ("endless fraction", 6, 5, 78.2, 58254.44, 38.17, 4, 6, 0.833),
        ("tie in progress", 6, 5, 70.2, 63705.23, 39.12, 8, 8, 0.833),
        ("tie to even, down", 11, 8, 78.62, 108401.6, 71.0, 2, 3, 0.727),
        ("tie to even, up", 12, 8, 68.38, 119478.29, 50.25, 5, 4, 0.667),
        ("without lots", 4, 3, 74.33, 36153.13, 0.0, 0, 0, 0.75),
    ]


@pytest.mark.parametrize("site", ["A", None])
@pytest.mark.parametrize("column", ["created_at", "start_date"])
def test_mart_raises_on_malformed_start_date_even_with_null_site(
    spark, tmp_path, site, column
):
    orders = ORDERS + [(9, site, "31.01.2025", None, 1.0)] * (column == "created_at")
    lots = LOTS + [(9, site, "31.01.2025", 1, 1)] * (column == "start_date")
    data_dir = write_tables(
        tmp_path, work_orders=orders, production_lots=lots, staff=STAFF
    )
    with pytest.raises(
        PySparkException, match=f"Malformed date in {column}: 31.01.2025"
    ):
        kpi_mart_job(spark, data_dir).count()


def test_typed_dates_and_floating_point_counts_give_the_same_kpis(tables):
    orders, lots, *_ = tables
    typed_orders = orders.withColumns(
        {name: F.col(name).try_cast("date") for name in ("created_at", "completed_at")}
    )
    float_cols = {
        name: F.expr(f"coalesce({name}, double('NaN'))")
        for name in ("percent_complete", "defects")
    }
    assert_rows_equal(
        build_base_mart(typed_orders, lots.withColumns(float_cols)).drop(
            "generated_at"
        ),
        compute_monthly_kpis(orders, lots),
    )


def test_missing_or_invalid_reference_tables_default_to_zero_and_are_logged(
    tables, tmp_path, caplog
):
    orders, lots, staff, suppliers = tables
    for name, df in {
        "staff": staff,
        "siteless": staff.drop("site"),
        "suppliers": suppliers,
    }.items():
        df.write.parquet(str(tmp_path / name))
    kpis = compute_monthly_kpis(orders, lots).filter(
        "site = 'A' AND year_month = '2024-01'"
    )

    def get_reference_counts(*table_names):
        mart = with_optional_reference_counts(
            kpis, *[str(tmp_path / name) for name in table_names]
        )
        return tuple(mart.select("employee_count", "supplier_count").first())

    assert get_reference_counts("staff", "absent") == (2, 0)
    assert get_reference_counts("absent", "suppliers") == (0, 3)
    assert get_reference_counts("siteless", "suppliers") == (0, 3)
    (tmp_path / "hollow").mkdir()
    assert get_reference_counts("sta*", "hollow") == (2, 0)
    assert sum("Side source not loaded" in message for message in caplog.messages) == 4


def test_mart_prunes_columns_and_aggregates_before_joining(spark, sample_dir):
    plan = get_physical_plan(kpi_mart_job(spark, sample_dir))
    assert not any(node in plan for node in ("Python", "Cartesian", "NestedLoop"))
    _, join_subtree = plan.split("Join")
    assert join_subtree.index("HashAggregate") < join_subtree.index("FileScan")
    assert plan.count("Exchange hashpartitioning") == 2
    assert "ReadSchema: struct<site:string>" in plan


def test_violations_are_logged_in_rule_order(tables, caplog):
    report = quality_report(*tables[:2])
    assert [row.violations for row in sorted(report.collect())] == [2, 1, 2, 1, 2]
    with caplog.at_level(logging.WARNING):
        messages = log_findings(report)
    assert messages == [
        "Nulls in orders.order_id",
        "Nulls in orders.created_at",
        "Duplicated order_id in orders",
        "Negative cost values found",
        "percent_complete out of range 0-100",
    ]
    assert len(caplog.messages) == 5


def test_duplicate_ids_are_counted_across_the_full_bigint_range(spark):
    ids = [
        None,
        None,
        None,
        0,
        63,
        63,
        64,
        -1,
        -64,
        -65,
        2**63 - 1,
        -(2**63),
        -(2**63),
        *range(128, 192),
    ]
    orders = make_df(
        spark, [(order_id, "A", "", None, 1.0) for order_id in ids], "work_orders"
    )
    report = quality_report(orders, make_df(spark, [], "production_lots"))
    assert report.filter("rule_no = 3").first().violations == len(ids) - len(set(ids))


def test_valid_rows_pass_all_checks(spark):
    report = quality_report(
        make_df(spark, ORDERS[:3], "work_orders"),
        make_df(spark, LOTS[:2], "production_lots"),
    )
    assert log_findings(report) == []


def test_reconciliation_detects_a_missing_row(tables):
    orders, lots, *_ = tables
    incomplete_mart = compute_monthly_kpis(orders, lots).filter(
        "NOT (site = 'C' AND year_month = '2024-03')"
    )
    mismatches = reconcile_mart(incomplete_mart, orders, lots).filter("NOT balanced")
    assert_rows_equal(
        mismatches.select("measure"), [("production_count",), ("defects_total",)]
    )
