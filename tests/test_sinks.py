"""Tests for exports and keyed tables: lossless round trips, overwrites, and state after a failed write."""

import csv
import io
import zipfile
from datetime import date, datetime
from xml.etree import ElementTree

import pytest
from pyspark.errors import PySparkException
from sitegauge.plans.dashboards import write_dashboards
from sitegauge.sinks import keyed_table
from sitegauge.sinks.files import write_csv
from sitegauge.sinks.keyed_table import KeyedTable
from sitegauge.sinks.workbooks import write_workbook_per_key, write_workbooks
from sitegauge.sources.workbooks import split_workbook
from tests.compare import assert_rows_equal, to_sorted_tuples
from tests.made_up import make_df

ROW_SCHEMA = "site string, year_month string, count bigint, total double, day date, time timestamp_ntz"


def make_kpi_df(spark, sites):
    timestamp = datetime(2026, 3, 29, 2, 30, 59, 999_999)
    rows = [
        (
            site,
            "NaT",
            2**62 + n,
            12345678.91 * n,
            date(2024, 2, 29) if n else None,
            timestamp,
        )
        for n, site in enumerate(sites)
    ]
    return make_df(spark, rows, ROW_SCHEMA)


def test_large_exports_are_split_into_files_preserving_row_order(spark, tmp_path):
    sites = [f"site {n:02}" for n in range(30)]
    sorted_df = make_kpi_df(spark, sites[::-1]).orderBy("site")
    write_csv(sorted_df, str(tmp_path / "csv"), rows_per_file=10)
    write_workbooks(sorted_df, str(tmp_path / "xlsx"), rows_per_file=10)

    csv_contents = [path.read_text() for path in sorted(tmp_path.glob("csv/*.csv"))]
    sheets = [
        split_workbook(path.read_bytes())
        for path in sorted(tmp_path.glob("xlsx/*.xlsx"))
    ]
    assert len(csv_contents) == len(sheets) == 3
    assert [
        row["site"]
        for text in csv_contents
        for row in csv.DictReader(text.splitlines())
    ] == sites
    assert [row[0][0] for _, _, rows in sheets for row in rows] == sites
    assert ",12345678.91," in csv_contents[-1]
    assert [is_number for _, is_number, _ in sheets[0][2][0]] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]


def test_rerun_leaves_one_valid_workbook_per_current_site(strained_spark, tmp_path):
    for sites in (["Gone", "a"], ["a", "A", "../a"]):
        write_workbook_per_key(
            make_kpi_df(strained_spark, sites), "site", ["year_month"], str(tmp_path)
        )
    workbook_paths = list(tmp_path.rglob("*.xlsx"))
    assert sorted(
        split_workbook(path.read_bytes())[2][0][0][0] for path in workbook_paths
    ) == ["../a", "A", "a"]
    assert len({path.name.lower() for path in workbook_paths}) == 3
    with zipfile.ZipFile(workbook_paths[0]) as archive:
        assert archive.testzip() is None and archive.comment == b"\n"
        assert all(
            ElementTree.fromstring(archive.read(name)) is not None
            for name in archive.namelist()
        )


def test_dashboard_renders_site_and_months(spark, tmp_path):
    site = "<b>R&D 100%s</b>"
    rows = [
        (site, "2024-04", 10, 0.25),
        (site, "2024-01", 5, 1.0),
        (site, "NaT", 9, 0.0),
        ("undated", "NaT", 1, 0.0),
    ]
    kpis_df = make_df(
        spark,
        rows,
        "site string, year_month string, orders_count bigint, completion_rate double",
    )
    (manifest_row,) = write_dashboards(kpis_df, str(tmp_path)).collect()
    (path,) = tmp_path.rglob("*.html")
    assert tuple(manifest_row) == (site, path.name, 2)
    page = ElementTree.fromstring(path.read_text())
    assert page.findtext("body/h1") == site
    assert page.find(".//polyline").get("points").split() == ["90.0,0.0", "630.0,150.0"]
    assert [title.text for title in page.findall(".//g/path/title")] == [
        "2024-01: 5",
        "2024-04: 10",
    ]


class TestKeyedTable:
    SCHEMA = "key bigint, value string"

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = KeyedTable(spark, str(tmp_path), self.SCHEMA, ["key"])
        table.replace(
            make_df(spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], self.SCHEMA), 0
        )
        return table

    def test_upsert_replaces_all_matching_rows_once_per_version(self, spark, table):
        table.upsert(make_df(spark, [(1, "new"), (3, "added")], self.SCHEMA), 1)
        table.upsert(make_df(spark, [(2, "ignored")], self.SCHEMA), 1)
        assert_rows_equal(
            table.read(), [(1, "new"), (2, "c"), (3, "added"), (None, "d")]
        )
        assert_rows_equal(
            table.effect_of(1),
            [(1, "new", 1), (3, "added", 1), (1, "a", -1), (1, "b", -1)],
        )

    @pytest.mark.parametrize(
        "compacted, broadcast_bytes", [(False, 2**26), (True, 2**26), (False, 0)]
    )
    def test_upsert_latest_handles_nulls_and_duplicates(
        self, spark, tmp_path, monkeypatch, compacted, broadcast_bytes
    ):
        monkeypatch.setattr(
            "sitegauge.operators.lookup.BROADCAST_LIMIT_BYTES", broadcast_bytes
        )
        schema = f"{self.SCHEMA}, day bigint, number bigint"
        order_columns = ["day", "number"]
        null_key_row = (None, "keyless", None, None)
        duplicate_rows = [(1, "a", None, None), (1, None, None, None)] * 2
        newer_rows = [(2, "newer", 9, None), (2, "beside", None, None)]
        first_batch = [
            (3, "first", 5, 1),
            (4, "first", 5, None),
            (5, "undated", None, 9),
            (6, "first", 5, 1),
        ]
        applied_rows = [
            (1, None, None, None),
            (3, "later", 5, 2),
            (5, "undated too", None, 1),
            (7, "added", 1, 1),
        ]
        ignored_rows = [
            (2, "late", 8, 1),
            (4, "late", 4, 1),
            (6, "as late", 5, 1),
            (None, "ignored", 9, 9),
        ]
        table = KeyedTable(spark, str(tmp_path), schema, ["key"])
        table.replace(
            make_df(
                spark,
                [
                    null_key_row,
                    *duplicate_rows,
                    *newer_rows,
                    (3, "a", None, None),
                    (4, "a", None, None),
                ],
                schema,
            ),
            0,
        )
        table.upsert_latest(make_df(spark, first_batch, schema), order_columns, 1)
        table.upsert_latest(make_df(spark, [], schema), order_columns, 2)
        assert table.effect_of(2).isEmpty()
        if compacted:
            table.compact()
        table.upsert_latest(
            make_df(spark, (applied_rows + ignored_rows) * 2, schema), order_columns, 3
        )

        assert_rows_equal(
            table.read(),
            [null_key_row, *newer_rows, first_batch[1], first_batch[3], *applied_rows],
        )
        expected_changes = [(*row, 1) for row in applied_rows] + [
            (*row, -1) for row in (*duplicate_rows, first_batch[0], first_batch[2])
        ]
        assert_rows_equal(table.effect_of(3), expected_changes)

    def test_failed_write_preserves_previous_version(self, spark, table):
        original_rows = to_sorted_tuples(table.read())
        failing_df = spark.range(4).selectExpr(
            "id AS key", "if(id < 3, 'x', raise_error('stop')) AS value"
        )
        with pytest.raises(PySparkException):
            table.upsert(failing_df, 1)
        assert not table.has(1) and to_sorted_tuples(table.read()) == original_rows

    def test_compaction_preserves_rows_and_supersedes_old_paths(
        self, spark, table, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "UPSERTS_BEFORE_COMPACTION", 2)
        for version in (1, 2):
            table.upsert(make_df(spark, [(1, f"v{version}")], self.SCHEMA), version)
        assert_rows_equal(table.effect_of(2), [(1, "v2", 1), (1, "v1", -1)])
        assert table.superseded_paths() == []
        table.upsert(make_df(spark, [(2, "v3")], self.SCHEMA), 3)
        assert_rows_equal(table.read(), [(1, "v2"), (2, "v3"), (None, "d")])
        superseded = table.superseded_paths()
        assert ["_commits" in path for path in superseded] == [True] * 3 + [False] * 3
        assert not [
            file
            for file in table.read().inputFiles()
            for path in superseded
            if path in file
        ]
