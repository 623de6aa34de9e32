"""Test that small batches and samples avoid the read and shuffle cost of processing the full table."""

import pytest

from sitegauge.analytics.estimates import sample_stratified_by_site
from sitegauge.changes.refresh import IncrementalKpis
from sitegauge.sinks.keyed_table import KeyedTable
from sitegauge.sources.tables import SCHEMAS, read_inbox
from sitegauge.storage import materialize
from sitegauge.streaming.alerts import StalledLots
from sitegauge.streaming.orders import ChangeIngest, OpenBacklog, OrderCompletions
from tests.compare import assert_rows_equal, count_read_and_shuffled_rows
from tests.made_up import change, make_df

NUM_ROWS = 200_000
ORDER_EXPRS = (
    "concat('S', id % 100) AS site",
    "string(DATE '2020-01-01' + int(id div 100)) AS created_at",
)
OPEN_ORDER_EXPRS = (*ORDER_EXPRS, "string(NULL) AS completed_at", "1D AS cost")
INSERT_CHANGE_EXPRS = (
    "id AS change_id",
    "'I' AS op",
    "TIMESTAMP_NTZ '2025-12-31' + INTERVAL 1 MINUTE * id AS changed_at",
)


def table(spark, key_col, *column_exprs):
    """Return a materialized DataFrame of NUM_ROWS rows with unsorted keys."""
    return materialize(
        spark.range(NUM_ROWS)
        .selectExpr(f"id * 7919 % {NUM_ROWS} AS id")
        .selectExpr(f"id AS {key_col}", *column_exprs)
    )


def make_completion_changes(spark, order_ids):
    rows = [
        change(NUM_ROWS + n, n, "U", 1, f"S{n % 100}", "2020-01-01", "2020-01-03", 1.0)
        for n in order_ids
    ]
    return make_df(spark, rows, "order_changes")


@pytest.mark.parametrize("broadcast_bytes", [2**26, 0])
def test_incremental_refresh_reads_only_affected_key_ranges(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "sitegauge.operators.lookup.BROADCAST_LIMIT_BYTES", broadcast_bytes
    )
    kpis = IncrementalKpis(spark, str(tmp_path))
    kpis.load(
        table(spark, "order_id", *OPEN_ORDER_EXPRS),
        make_df(spark, [], "production_lots"),
    )
    batch = make_completion_changes(
        spark, [*range(20), *range(NUM_ROWS - 20, NUM_ROWS)]
    )
    assert (
        max(
            count_read_and_shuffled_rows(
                spark, lambda: kpis.apply(batch, make_df(spark, [], "lot_changes"), 1)
            )
        )
        < NUM_ROWS / 8
    )
    assert_rows_equal(
        kpis.current().selectExpr("sum(orders_count)", "sum(completed_count)"),
        [(NUM_ROWS, 40)],
    )


def test_upsert_and_its_changelog_read_each_stored_batch_once(spark, tmp_path):
    batch_size = 10_000
    keyed_table = KeyedTable(spark, str(tmp_path), "key bigint, place bigint", ["key"])
    first_df, second_df, third_df = (
        spark.range(batch_size).selectExpr("id AS key", f"{version}L AS place")
        for version in range(3)
    )
    keyed_table.replace(first_df, 0)
    keyed_table.upsert(second_df, 1)

    def upsert_and_check_changelog():
        keyed_table.upsert_latest(third_df, ["place"], 2)
        assert_rows_equal(
            keyed_table.effect_of(2).groupBy("place", "sign").count(),
            [(1, -1, batch_size), (2, 1, batch_size)],
        )

    # Allow one scan each of the incoming rows, the base snapshot, the previous batch and the newly written batch.
    assert (
        count_read_and_shuffled_rows(spark, upsert_and_check_changelog)[0]
        <= 4 * batch_size
    )


def test_backlog_reads_only_the_affected_site_to_find_the_next_oldest_order(
    spark, tmp_path
):
    job = OpenBacklog(spark, str(tmp_path))
    job.load(table(spark, "order_id", *OPEN_ORDER_EXPRS))
    assert (
        max(
            count_read_and_shuffled_rows(
                spark,
                lambda: job.store(
                    job.transform(make_completion_changes(spark, [7])), 1
                ),
            )
        )
        < NUM_ROWS / 8
    )
    site_backlog = (
        job.result()
        .filter("site = 'S7'")
        .selectExpr("open_count", "open_cost", "string(oldest_created)")
    )
    assert_rows_equal(site_backlog, [(1999, 1999.0, "2020-01-02 00:00:00")])


def test_completions_read_only_milestones_of_changed_orders(spark, tmp_path):
    job = OrderCompletions(spark, str(tmp_path))
    job.store(
        job.transform(
            table(spark, "order_id", *OPEN_ORDER_EXPRS, *INSERT_CHANGE_EXPRS)
        ),
        1,
    )
    assert (
        max(
            count_read_and_shuffled_rows(
                spark,
                lambda: job.store(
                    job.transform(make_completion_changes(spark, range(20))), 2
                ),
            )
        )
        < NUM_ROWS / 8
    )
    assert job.result().count() == 20


def test_stall_alerts_read_only_changed_or_due_lots(spark, tmp_path):
    job = StalledLots(spark, str(tmp_path))
    changes = table(
        spark, "prod_id", "'A' AS site", "50L AS percent_complete", *INSERT_CHANGE_EXPRS
    )
    job.store(job.transform(changes.filter(f"prod_id < {NUM_ROWS - 10}")), 1)
    initial_count = job.result().count()
    batch = materialize(job.transform(changes.filter(f"prod_id >= {NUM_ROWS - 10}")))
    assert (
        max(count_read_and_shuffled_rows(spark, lambda: job.store(batch, 2)))
        < NUM_ROWS / 4
    )
    assert job.result().count() == initial_count + 10


def test_stratified_sample_shuffles_few_rows(spark):
    orders = materialize(
        spark.range(NUM_ROWS).selectExpr("id AS order_id", "string(id % 3) AS site")
    )
    _, rows_shuffled = count_read_and_shuffled_rows(
        spark, lambda: sample_stratified_by_site(orders).collect()
    )
    assert 0 < rows_shuffled < NUM_ROWS / 8


@pytest.mark.parametrize("broadcast_bytes", [20_000, 1_000])
def test_stratified_sample_shuffles_few_rows_with_many_duplicate_ids(
    spark, monkeypatch, broadcast_bytes
):
    duplicate_ids = spark.range(0, NUM_ROWS, 2_000)
    ids = spark.range(NUM_ROWS).union(duplicate_ids).union(duplicate_ids)
    orders = materialize(ids.selectExpr("id AS order_id", "string(id % 3) AS site"))
    expected = sample_stratified_by_site(orders).collect()
    sample = []
    monkeypatch.setattr(
        "sitegauge.operators.lookup.BROADCAST_LIMIT_BYTES", broadcast_bytes
    )
    _, rows_shuffled = count_read_and_shuffled_rows(
        spark, lambda: sample.extend(sample_stratified_by_site(orders).collect())
    )
    assert 0 < rows_shuffled < NUM_ROWS / 4
    assert_rows_equal(sample, expected)


def test_stream_uses_rocksdb_state_store_in_a_new_session(spark, tmp_path):
    session = spark.newSession()
    make_completion_changes(session, [1]).write.parquet(str(tmp_path / "inbox"))
    stream_df = read_inbox(session, str(tmp_path / "inbox"), SCHEMAS["order_changes"])
    query = ChangeIngest(session, str(tmp_path / "job")).start(
        stream_df, state_partitions=1
    )
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
