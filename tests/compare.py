"""Helpers for comparing actual and expected rows, ignoring row order."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from sitegauge.sources.tables import SCHEMAS, table_path

Key = TypeVar("Key")
Rows = DataFrame | pa.Table | Iterable[Sequence]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        optional_tables = (
            ["embeddings"] if Path(table_path(data_dir, "embeddings")).exists() else []
        )
        for name in [*SCHEMAS, *optional_tables]:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(statement))


def submit_concurrently(
    func: Callable[[Key], object], keys: Iterable[Key]
) -> Iterator[dict[Key, Future]]:
    """Yield a dict of ``func(key)`` futures for a fixture. Small jobs mostly wait, so several run concurrently."""
    pool = ThreadPoolExecutor(5)
    yield {key: pool.submit(func, key) for key in dict.fromkeys(keys)}
    pool.shutdown(cancel_futures=True)


def get_selected_params(request: pytest.FixtureRequest, param_name: str) -> list:
    """Return the values of ``param_name`` for the selected tests that use the requesting fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    return [test.callspec.params[param_name] for test in tests]


def to_sorted_tuples(rows: Rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order that tolerates small floating-point differences."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return exact_values, [
            f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return (
            math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-9)
            or math.isnan(one)
            and math.isnan(other)
        )
    return one == other


def assert_rows_equal(actual: Rows, expected: Rows) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual_schema, expected_schema = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert (
        actual_schema == expected_schema
    ), f"got columns {actual_schema}, expected {expected_schema}"
    assert_rows_equal(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan of ``df``."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics for each stage of the Spark jobs it triggers."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = jvm_sc.statusStore()
    stage_ids = set()
    for job in map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)):
        # Long sessions evict skipped stages first, however recent. Every executed stage must still be retained.
        retained_ids = {
            stage_id for stage_id in job.stageIds if tracker.getStageInfo(stage_id)
        }
        assert (
            len(job.stageIds) - len(retained_ids)
            <= status_store.job(job.jobId).numSkippedStages()
        )
        stage_ids |= retained_ids
    return list(map(status_store.lastStageAttempt, stage_ids))


def count_read_and_shuffled_rows(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return its total input and shuffle write record counts."""
    stages = collect_stage_metrics(spark, action)
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.shuffleWriteRecords() for stage in stages
    )
