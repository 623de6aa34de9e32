"""Tests that every job handles empty input tables."""

import pytest

from sitegauge.cli import find_jobs
from tests.compare import get_selected_params, submit_concurrently

# Exclude seed_source: generating seed data requires sites, so it rejects empty tables by design.
JOBS = {name: job for name, job in find_jobs().items() if name != "seed_source"}

# These reports emit one row per rule, column or metric regardless of the input.
FIXED_ROW_COUNTS = {
    "quality_report": 5,
    "column_profile": 18,
    "date_text_audit": 6,
    "mart_reconciliation": 5,
}


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    yield from submit_concurrently(
        lambda name: JOBS[name](spark, empty_dir).collect(),
        get_selected_params(request, "name"),
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(empty_results, name):
    rows = empty_results[name].result()
    assert len(rows) == FIXED_ROW_COUNTS.get(name, 0)
    for row in map(lambda row: row.asDict(), rows):
        assert (
            row.get("passed", True)
            and row.get("balanced", True)
            and not row.get("blocks_run")
        )
        assert all(
            value == 0
            for column, value in row.items()
            if column.endswith(("_count", "_total"))
        )
