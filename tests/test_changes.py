"""Tests for applying late, replayed and interrupted CDC batches to persisted tables."""

from datetime import datetime

import pytest

from sitegauge.changes.kpis import backfill_months, publish_order_kpis
from sitegauge.changes.orders import OrdersTable, close_stale_orders, order_history
from sitegauge.changes.refresh import IncrementalKpis
from tests.compare import (
    assert_rows_equal,
    count_read_and_shuffled_rows,
    to_sorted_tuples,
)
from tests.made_up import change, make_df


def test_late_and_replayed_changes_do_not_undo_updates_or_deletes(spark, tmp_path):
    orders = OrdersTable(spark, str(tmp_path))
    orders.load(
        make_df(
            spark,
            [(n, "A", None, None, 1.0) for n in (1, 1, 2, None, None)],
            "work_orders",
        )
    )
    newer_df = make_df(
        spark,
        [change(5, 1, "U", 9, "B", None, None, 2.0), change(6, 2, "D", 9)],
        "order_changes",
    )
    older_df = make_df(
        spark,
        [change(n, n, "U", 9, "Old", None, None, 0.0) for n in (1, 2)],
        "order_changes",
    )
    for batch_df, batch_no in (
        (newer_df, 1),
        (older_df, 2),
        (older_df, 2),
        (newer_df, 3),
    ):
        orders.merge(batch_df, batch_no)
    assert_rows_equal(
        orders.current().select("order_id", "site"),
        [(1, "B"), (None, "A"), (None, "A")],
    )
    assert orders.table.effect_of(3).isEmpty()


def test_batch_above_broadcast_limit_does_not_shuffle_target_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("sitegauge.operators.lookup.BROADCAST_LIMIT_BYTES", 4_000)
    num_rows = 50_000
    orders = OrdersTable(spark, str(tmp_path))
    orders.load(spark.range(num_rows).selectExpr("id AS order_id", "'A' AS site"))
    batch_df = make_df(
        spark,
        [change(n, n, "U", 1, "B", None, None, 1.0) for n in range(0, num_rows, 100)],
        "order_changes",
    )
    assert (
        count_read_and_shuffled_rows(spark, lambda: orders.merge(batch_df, 1))[1]
        < num_rows / 4
    )
    assert (
        count_read_and_shuffled_rows(spark, lambda: orders.current().toArrow())[1]
        < num_rows / 4
    )
    assert_rows_equal(
        orders.current().select("order_id", "site"),
        [(n, "A" if n % 100 else "B") for n in range(num_rows)],
    )


def test_merging_scattered_ids_does_not_scan_initial_load(spark, tmp_path):
    num_rows = 50_000
    orders = OrdersTable(spark, str(tmp_path))
    orders.load(spark.range(num_rows).selectExpr("id AS order_id", "'A' AS site"))

    def merge_after_restarts():
        for batch_no, (day, site) in enumerate([(2, "B"), (1, "Late")], 1):
            changes = [
                change(n, n, "U", day, site, None, None, 1.0)
                for n in range(0, num_rows, 100)
            ]
            OrdersTable(spark, str(tmp_path)).merge(
                make_df(spark, changes, "order_changes"), batch_no
            )

    assert count_read_and_shuffled_rows(spark, merge_after_restarts)[0] < num_rows / 10
    assert_rows_equal(
        orders.current().select("order_id", "site"),
        [(n, "A" if n % 100 else "B") for n in range(num_rows)],
    )


@pytest.mark.parametrize(
    "ids, compacted",
    [([1, 1, 2, 5, 5, None], False), ([1, 1, 2, 5, 5, None], True), ([], False)],
)
def test_merge_keeps_latest_changes_with_nulls_duplicates_and_compaction(
    spark, tmp_path, ids, compacted
):
    def make_batch(site, day):
        values = (site, None, None, None)
        changes = [
            change(day, 1, "U", day, *values),
            change(None, 3, "U", day, *values),
            change(day, None, "U", day),
        ]
        null_timestamp_change = (day, 4, None, None, None, *values)
        return make_df(
            spark,
            [
                *changes,
                null_timestamp_change,
                change(day, 2, "D" if day == 9 else "U", day),
            ]
            * 2,
            "order_changes",
        )

    orders = OrdersTable(spark, str(tmp_path))
    orders.load(
        make_df(spark, [(n, None, None, None, 1.0) for n in ids], "work_orders")
    )
    orders.merge(make_batch("New", 9), 1)
    orders.merge(make_df(spark, [], "order_changes"), 2)
    if compacted:
        orders.table.compact()
    orders.merge(make_batch("Late", 1), 3)
    unchanged_rows = [(n, None) for n in ids if n in (5, None)]
    assert_rows_equal(
        orders.current().select("order_id", "site"),
        [(1, "New"), (3, "New"), (4, "Late"), *unchanged_rows],
    )
    assert_rows_equal(
        orders.table.effect_of(3).select("order_id", "site", "sign"),
        [(4, "Late", 1), (4, "New", -1)],
    )


def test_refresh_recovers_from_failure_and_rewrites_only_changed_rows(
    spark, tmp_path, monkeypatch
):
    orders = [
        (1, "A", "2024-01-05", None, 0.07),
        (2, "A", "2024-01-06", None, 1e22),
        (3, "Closing", "2024-01-07", None, 5.0),
        (4, "Quiet", "2024-01-08", None, 6.0),
    ]
    changes = [
        change(1, 2, "U", 1, "A", "2024-01-06", None, 0.01),
        change(2, 3, "D", 1),
    ]
    batch = make_df(spark, changes, "order_changes"), make_df(spark, [], "lot_changes")
    kpis = IncrementalKpis(spark, str(tmp_path))
    kpis.load(
        make_df(spark, orders, "work_orders"), make_df(spark, [], "production_lots")
    )

    def fail_upsert(df, version):
        raise OSError("stopped between the two tables")

    monkeypatch.setattr(kpis.kpis, "upsert", fail_upsert)
    with pytest.raises(OSError):
        kpis.apply(*batch, batch_no=1)
    restarted_kpis = IncrementalKpis(spark, str(tmp_path))
    restarted_kpis.apply(*batch, batch_no=1)
    restarted_kpis.apply(*batch, batch_no=1)

    metrics_df = restarted_kpis.current().select("site", "orders_count", "cost_total")
    assert to_sorted_tuples(metrics_df) == [("A", 2, 0.08), ("Quiet", 1, 6.0)]
    assert_rows_equal(
        restarted_kpis.kpis.effect_of(1).filter("sign = 1").select("site"),
        [("A",), ("Closing",)],
    )


def test_backfill_clears_month_without_orders_and_preserves_other_partitions(
    strained_spark, tmp_path
):
    def make_orders_df(*dates):
        return make_df(
            strained_spark,
            [(1, "A", created_at, None, 1.0) for created_at in dates],
            "work_orders",
        )

    publish_order_kpis(
        make_orders_df("2025-09-30", "2025-10-01", "2025-11-01"), str(tmp_path)
    )
    original_files = list(tmp_path.glob("year_month=2025-09/*"))
    corrected_df = make_orders_df(
        "2025-09-01", "2025-09-02", "2025-11-30 23:59:59", "2025-11-02", "2025-11-31"
    )
    for _ in range(2):
        backfilled_df = backfill_months(
            corrected_df, ["2025-10", "2025-11"], str(tmp_path)
        )
        metrics_df = backfilled_df.select("year_month", "orders_count", "rebuilt")
        assert_rows_equal(metrics_df, [("2025-09", 1, False), ("2025-11", 2, True)])
    assert list(tmp_path.glob("year_month=2025-09/*")) == original_files


def test_close_stale_orders_is_idempotent(spark):
    orders_df = make_df(
        spark,
        [(1, "A", "2024-12-31 23:59:59", None, 1.0), (2, "A", "2024-01-01", "", 1.0)],
        "work_orders",
    )
    closed_df = close_stale_orders(orders_df)
    assert_rows_equal(
        closed_df.select("completed_at", "was_updated"),
        [("2025-04-30", True), ("", False)],
    )
    assert close_stale_orders(closed_df).filter("was_updated").isEmpty()


def test_history_skips_duplicates_and_starts_new_version_after_delete(spark):
    unchanged_values = ("A", None, None, float("nan"))
    changes = [
        change(1, 1, "D", 0),
        change(2, 1, "I", 1, *unchanged_values),
        change(3, 1, "U", 2, *unchanged_values),
        change(4, 1, "D", 3),
        change(5, 1, "I", 4, *unchanged_values),
        change(6, 1, "U", 4),
    ]
    history_df = order_history(make_df(spark, changes * 2, "order_changes"))
    assert_rows_equal(
        history_df.select("version_no", "site", "valid_from", "valid_to"),
        [
            (1, "A", datetime(2026, 1, 2), datetime(2026, 1, 4)),
            (2, "A", datetime(2026, 1, 5), datetime(2026, 1, 5)),
            (3, None, datetime(2026, 1, 5), None),
        ],
    )
