"""Tests for recovering dates in non-standard formats. The malformed dates are synthetic test data."""

import re
from datetime import datetime

from sitegauge.definitions import load_definition
from sitegauge.quality.date_formats import (
    date_format_inference_job,
    parse_free_form_dates,
    infer_date_formats,
    recover_dates,
    repair_dates,
    repaired_lots_job,
    repaired_orders_job,
)
from tests.compare import assert_rows_equal, run_sql, to_sorted_tuples
from tests.made_up import make_df, write_tables


def test_resolves_ambiguous_dates_by_site_then_column_format(spark):
    cases = [
        ("Berlin", "31.01.2025", "d.M.yyyy", datetime(2025, 1, 31), "text"),
        ("Berlin", "03.04.2025 8:30", "d.M.yyyy", datetime(2025, 4, 3, 8, 30), "site"),
        (None, "05.06.2025", "d.M.yyyy", datetime(2025, 6, 5), "column"),
        ("Boston", "01/31/2025", "M/d/yyyy", datetime(2025, 1, 31), "text"),
        ("Boston", "03/04/2025", "M/d/yyyy", datetime(2025, 3, 4), "site"),
        ("Bristol", "30/01/2025", "d/M/yyyy", datetime(2025, 1, 30), "text"),
        ("Bristol", "31/01/2025", "d/M/yyyy", datetime(2025, 1, 31), "text"),
        ("Bristol", "03/04/2025", "d/M/yyyy", datetime(2025, 4, 3), "site"),
        ("", " 2025-1-5T10:00:00 ", "yyyy-M-d", datetime(2025, 1, 5, 10), "text"),
        ("", "31 Jan 2025", "d MMM yyyy", datetime(2025, 1, 31), "text"),
        ("", "Jan 31, 2025", "MMM d, yyyy", datetime(2025, 1, 31), "text"),
        ("", "31-Jan-2025", "d-MMM-yyyy", datetime(2025, 1, 31), "text"),
        ("", "1/31/2025 3:00 PM", "M/d/yyyy", datetime(2025, 1, 31, 15), "text"),
        ("", "2025-01-31T10:00:00Z", "yyyy-M-d", datetime(2025, 1, 31, 10), "text"),
        ("", "20250131", "yyyyMd", datetime(2025, 1, 31), "text"),
        ("", "31.12.99", None, None, "ambiguous"),
        ("", "03-04-2025", None, None, "ambiguous"),
        ("", "2024-02-30", None, None, "not_a_date"),
        ("", "tbd", None, None, "not_a_date"),
    ]
    orders_df = make_df(
        spark,
        [(1, site, "2025-01-01", text, 1.0) for site, text, *_ in cases] * 2,
        "work_orders",
    )
    expected = [
        ("work_orders", "completed_at", site, text, 2, *outcome)
        for site, text, *outcome in cases
    ]
    assert_rows_equal(recover_dates({"work_orders": orders_df}), expected)


def test_malformed_counts_match_date_audit(spark, awkward_dir):
    malformed_df = date_format_inference_job(spark, awkward_dir).filter(
        "decided_by <> 'source_form'"
    )
    counts_df = malformed_df.groupBy("table_name", "column_name").sum("row_count")
    audit = run_sql(load_definition("date_text_audit"), awkward_dir).select(
        ["table_name", "column_name", "malformed_count"]
    )
    assert_rows_equal(counts_df, [row for row in to_sorted_tuples(audit) if row[-1]])


def test_repairs_both_date_columns_when_site_is_null(strained_spark):
    rows = [
        (1, None, "31.01.2025", "2025/2/3 8:30", 1.0),
        (2, "A", "2025-01-01", "tbd", 2.0),
    ]
    orders_df = make_df(strained_spark, rows, "work_orders")
    repaired_df = repair_dates(
        "work_orders", orders_df, recover_dates({"work_orders": orders_df})
    )
    assert_rows_equal(
        repaired_df,
        [(1, None, "2025-01-31", "2025-02-03 08:30:00", 1.0, True), (*rows[1], False)],
    )


def test_parses_dotted_dates_in_sample_data_as_day_first(spark, sample_dir):
    expected = []
    for *leading_values, completed_at, cost in to_sorted_tuples(
        run_sql("SELECT * FROM work_orders", sample_dir)
    ):
        date_match = re.fullmatch(r"(\d\d)\.(\d\d)\.(\d{4})", completed_at or "")
        expected.append(
            (
                *leading_values,
                date_match.expand(r"\3-\2-\1") if date_match else completed_at,
                cost,
                bool(date_match),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(repaired_orders_job(spark, sample_dir), expected)


def test_infers_century_and_format_shares_from_column(spark, tmp_path):
    lots = [
        (1, "A", start_date, 0, 0)
        for start_date in (
            "2025-01-01",
            "2024-01-01 08:00:00",
            "31.12.99",
            "30.12.26",
            "tbd",
            "",
        )
    ]
    formats_df = infer_date_formats(
        {"production_lots": make_df(spark, lots, "production_lots")}
    )
    expected_shares = [("yyyy-MM-dd", 0.4), ("d.M.yy", 0.4), (None, 0.2)]
    assert_rows_equal(
        formats_df.select("inferred_format", "format_share").distinct(), expected_shares
    )
    repaired_df = repaired_lots_job(
        spark, write_tables(tmp_path, production_lots=lots)
    ).filter("was_repaired")
    assert_rows_equal(
        repaired_df.select("start_date"), [("1999-12-31",), ("2026-12-30",)]
    )


def test_parses_free_form_dates_independently(strained_spark):
    expected_by_text = {
        "2025-03-30 02:30:00": (datetime(2025, 3, 30, 2, 30), None),
        " 2025/1/31t1:02:03.1234567 -05:00 ": (
            datetime(2025, 1, 31, 1, 2, 3, 123456),
            None,
        ),
        "1 SEPTEMBER 2025 12:05am": (datetime(2025, 9, 1, 0, 5), None),
        "may 2, 2025 12:05 PM": (datetime(2025, 5, 2, 12, 5), None),
        "3.4.76": (datetime(1976, 3, 4), datetime(1976, 4, 3)),
        "13-4-75": (datetime(2075, 4, 13), None),
        "4/4/2025": (datetime(2025, 4, 4), None),
    }
    unparseable = [
        "",
        "0000-01-01",
        "2/30/2025",
        "1/2-2025",
        "1 Janu 2025",
        "1/2/2025 13:00 PM",
        "2025-01-01 24:00",
    ]
    expected_by_text |= dict.fromkeys(
        [*unparseable, "2025-01-01 1:00:60", "1/2/202", "20250131"], (None, None)
    )
    lots_df = make_df(
        strained_spark,
        [(1, "A", text, 0, 0) for text in [*expected_by_text, None] * 2],
        "production_lots",
    )
    expected = [
        ("production_lots", "start_date", text, 2, *timestamps)
        for text, timestamps in expected_by_text.items()
    ]
    assert_rows_equal(parse_free_form_dates({"production_lots": lots_df}), expected)
