"""End-to-end tests for the reporting pipeline."""

import json
import uuid
from dataclasses import replace

import pytest

from sitegauge import cli
from sitegauge.definitions import load_definition
from tests.compare import assert_rows_equal, run_sql

ORDER = (1, "A", "2024-01-05", "2024-01-15", 10.5)
LOT = (1, "B", "2024-02-03", 50, 1)


def read_files_recursively(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_jobs_can_be_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "site_headcount" in capsys.readouterr().out
    cli.main(["job", "site_headcount", awkward_dir, "--output", str(tmp_path)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)),
        run_sql(load_definition("site_headcount"), awkward_dir),
    )
