"""Streaming jobs that are stopped in the middle of a batch, and rows that arrive late."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from sitegauge.definitions import load_definition
from sitegauge.sinks.keyed_table import KeyedTable
from sitegauge.sources.tables import SCHEMAS, read_inbox, read_table, read_tables
from sitegauge.sources.uploads import read_uploads
from sitegauge.streaming.alerts import QualityMonitor, StalledLots
from sitegauge.streaming.kpis import KpiStream
from sitegauge.streaming.orders import ChangeIngest, OpenBacklog, OrderCompletions
from sitegauge.streaming.staff import StaffHeadcount
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    run_sql,
    get_selected_params,
    submit_concurrently,
)
from tests.made_up import change, make_df

# Per job, its feeds and the statement of its final result.
STREAMS = {
    KpiStream: (["work_orders", "production_lots"], "streamed_kpis"),
    ChangeIngest: (["order_changes"], "landed_changes"),
    OpenBacklog: (["order_changes"], "open_backlog"),
    OrderCompletions: (["order_changes"], "order_completions"),
    QualityMonitor: (["order_changes", "lot_changes"], "quality_windows"),
    StalledLots: (["lot_changes"], "stalled_lots"),
}


def fail_after_first_write(job):
    """Make ``job`` fail as soon as one of its tables has taken the batch, before Spark records that."""
    for table in vars(job).values():
        if isinstance(table, KeyedTable):

            def commit_then_stop(*arguments, commit=table._commit):
                commit(*arguments)
                raise OSError("stopped in the middle of a batch")

            table._commit = commit_then_stop
    return job


@pytest.fixture(scope="module")
def resumed_results(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_with_a_stop(kind):
        folder, (feeds, _) = root / kind.__name__, STREAMS[kind]
        side_tables = (
            read_tables(spark, awkward_dir, "staff", "supplier_list")
            if kind is KpiStream
            else []
        )

        def new_job():
            job = kind(spark, str(folder / "job"), *side_tables)
            if kind is OpenBacklog:
                job.load(read_table(spark, awkward_dir, "work_orders"))
            return job

        def deliver(half):
            """Half of the rows at random, so that copies and neighbours in time fall into different batches."""
            for feed in feeds:
                rows = read_table(spark, awkward_dir, feed).randomSplit(
                    [1.0, 1.0], seed=1
                )[half]
                rows.write.parquet(str(folder / feed / str(half)))
            return [
                read_inbox(spark, str(folder / feed), SCHEMAS[feed]) for feed in feeds
            ]

        new_job().start(*deliver(0)).awaitTermination()
        streams = deliver(1)
        with pytest.raises(StreamingQueryException, match="stopped in the middle"):
            fail_after_first_write(new_job()).start(*streams).awaitTermination()
        job = new_job()
        job.start(*streams).awaitTermination()
        return job.result().toArrow()

    yield from submit_concurrently(
        run_with_a_stop, get_selected_params(request, "kind")
    )


@pytest.mark.parametrize("kind", STREAMS, ids=lambda kind: kind.__name__)
def test_a_stopped_job_resumes_without_losing_or_doubling_rows(
    resumed_results, awkward_dir, kind
):
    assert_tables_equal(
        resumed_results[kind].result(),
        run_sql(load_definition(STREAMS[kind][1]), awkward_dir),
    )


def test_a_late_change_withdraws_a_stall_alert(spark, tmp_path):
    job = StalledLots(spark, str(tmp_path / "job"))
    inbox = str(tmp_path / "inbox")

    def alerts_after(*changes):
        rows = [
            change(change_id, lot, "U", day, "A", None, 50, 0)
            for change_id, lot, day in changes
        ]
        make_df(spark, rows, "lot_changes").write.mode("append").parquet(inbox)
        job.start(read_inbox(spark, inbox, SCHEMAS["lot_changes"])).awaitTermination()
        return sorted(row.change_id for row in job.result().collect())

    assert alerts_after((1, 7, 0), (2, 7, 28), (3, 8, 14)) == [1]
    assert alerts_after((4, 7, 14), (5, None, 28.001)) == [3]


def test_a_late_insert_makes_an_earlier_completion_count(spark, tmp_path):
    job = OrderCompletions(spark, str(tmp_path / "job"))
    inbox = str(tmp_path / "inbox")
    arrivals = [
        change(2, 7, "U", 3, "Early", "2026-01-01", "2026-01-04", 1.0),
        change(3, 7, "I", 9, "Late", "2026-01-01", "2026-01-10", 1.0),
        change(1, 7, "I", 0, "Early", "2026-01-01", None, 1.0),
    ]
    for arrival in arrivals:
        make_df(spark, [arrival], "order_changes").write.mode("append").parquet(inbox)
    job.start(
        read_inbox(spark, inbox, SCHEMAS["order_changes"], files_per_batch=1)
    ).awaitTermination()
    assert_rows_equal(
        job.matches.read(before=3).select("site", "lead_days"), [("Late", 9)]
    )
    assert_rows_equal(job.result().select("site", "lead_days"), [("Early", 3)])


def test_headcounts_follow_files_in_a_folder_across_a_stop(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    files = read_uploads(spark, str(inbox), streaming=True)

    def land(name, text, age_days):
        (inbox / name).write_text(text)
        moment = (inbox / name).stat().st_mtime - age_days * 86_400
        os.utime(inbox / name, (moment, moment))

    def new_job():
        return StaffHeadcount(spark, str(tmp_path / "job"))

    land("first.csv", "emp_id,site\n1,A\n2,B\n3,C\n,A\n", age_days=1)
    new_job().start(files).awaitTermination()
    assert_rows_equal(new_job().result(), [("A", 2, 1), ("B", 1, 0), ("C", 1, 0)])

    land("moves.csv", "emp_id,site\n1,B\n3,\n,B\n", age_days=0)
    land("outdated.csv", "emp_id,site\n2,A\n4,D\n", age_days=60)
    land("broken.csv", "emp_id;site\n", age_days=0)
    with pytest.raises(StreamingQueryException, match="stopped in the middle"):
        fail_after_first_write(new_job()).start(files).awaitTermination()
    new_job().start(files).awaitTermination()
    assert_rows_equal(new_job().result(), [("A", 1, 1), ("B", 3, 1), ("D", 1, 0)])
    assert spark.read.parquet(str(tmp_path / "job" / "rejected_files")).count() == 1
