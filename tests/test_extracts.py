"""Test extract diffs when the changed keys exceed the broadcast limit."""

import pytest

from sitegauge.changes.extracts import (
    apply_change_table,
    build_change_table,
    diff_extracts,
)
from sitegauge.operators.changes import apply_changes
from sitegauge.storage import materialize
from tests.compare import (
    assert_rows_equal,
    count_read_and_shuffled_rows,
    collect_stage_metrics,
)
from tests.made_up import make_df

NUM_ROWS = 40_000


@pytest.fixture(autouse=True)
def low_broadcast_limit(monkeypatch):
    monkeypatch.setattr("sitegauge.operators.lookup.BROADCAST_LIMIT_BYTES", 4_000)


def test_unchanged_rows_are_shuffled_only_as_checksums(spark):
    def run_with_shuffle_limit(max_rows, build_df):
        results = []
        assert (
            count_read_and_shuffled_rows(
                spark, lambda: results.append(materialize(build_df()))
            )[1]
            < max_rows
        )
        return results[0]

    old_df = materialize(
        spark.range(NUM_ROWS).selectExpr(
            "xxhash64(id) AS key", "'A' AS site", "id AS cost"
        )
    )
    changes = spark.range(NUM_ROWS - 600, NUM_ROWS + 300).selectExpr(
        "xxhash64(id) AS key",
        "'B' AS site",
        "id AS cost",
        f"CASE WHEN id >= {NUM_ROWS} THEN 'I' WHEN id % 2 = 0 THEN 'U' ELSE 'D' END AS op",
        "TIMESTAMP_NTZ '2026-01-02' AS changed_at",
        "id AS change_id",
    )
    new_df = run_with_shuffle_limit(
        NUM_ROWS / 4, lambda: apply_changes(old_df, changes, "key")
    )
    diff_df = run_with_shuffle_limit(
        2.25 * NUM_ROWS, lambda: diff_extracts(old_df, new_df, "key")
    )
    change_table = run_with_shuffle_limit(
        NUM_ROWS / 4, lambda: build_change_table(diff_df, new_df, "key")
    )

    expected = changes.selectExpr(
        "key",
        "op",
        "bigint(op <> 'I')",
        "bigint(op <> 'D')",
        "if(op = 'U', 'site', NULL)",
    )
    assert_rows_equal(diff_df, expected)
    assert_rows_equal(
        run_with_shuffle_limit(
            NUM_ROWS / 4, lambda: apply_change_table(old_df, change_table, "key")
        ),
        new_df,
    )


def test_diff_and_change_table_scan_each_extract_at_most_three_times(spark):
    old_df = materialize(spark.range(NUM_ROWS).selectExpr("id AS key", "'A' AS site"))
    new_df = materialize(
        old_df.selectExpr("key", "if(key % 1000 = 0, 'B', site) AS site")
    )
    expected = [(key, "U", 1, 1, "site") for key in range(0, NUM_ROWS, 1000)]
    rows_read, _ = count_read_and_shuffled_rows(
        spark,
        lambda: assert_rows_equal(
            diff_extracts(old_df, new_df, "key", materialize), expected
        ),
    )
    assert rows_read < 3.1 * 2 * NUM_ROWS


def test_checksum_tasks_scale_with_input_size_without_an_extra_count_scan(
    spark, monkeypatch
):
    monkeypatch.setattr("sitegauge.changes.extracts.SUMMED_ROWS_PER_TASK", 1_000)
    df = materialize(spark.range(NUM_ROWS).selectExpr("id AS key", "'A' AS site"))
    stages = collect_stage_metrics(spark, lambda: diff_extracts(df, df, "key"))
    assert max(stage.numTasks() for stage in stages) >= 2 * NUM_ROWS / 1_000
    assert sum(stage.inputRecords() for stage in stages) <= 2 * 2 * NUM_ROWS


@pytest.mark.parametrize("broadcast_bytes", [4_000, 100])
def test_stored_change_table_handles_nulls_duplicates_and_empty_extracts(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "sitegauge.operators.lookup.BROADCAST_LIMIT_BYTES", broadcast_bytes
    )
    nan, stored_tables = float("nan"), []
    unchanged = [(1, "A", nan), (1, None, None), (None, "A", 1.0)]
    old_rows = [
        *unchanged,
        (2, "A", 1.0),
        (4, "A", 1.0),
        (5, "A", 1.0),
        (5, "B", 2.0),
        (6, None, nan),
        *[(7, "A", 1.0)] * 2,
    ]
    new_rows = [
        *unchanged,
        (3, "A", 1.0),
        *[(4, "A", 1.0)] * 3,
        (5, "A", 2.0),
        (5, "B", 1.0),
        (6, "", None),
        (7, None, None),
    ]
    updates = [
        (4, "U", 1, 3, ""),
        (5, "U", 2, 2, ""),
        (6, "U", 1, 1, "site,cost"),
        (7, "U", 2, 1, "site,cost"),
    ]

    def store_changes(changes):
        stored_tables.append(materialize(changes))
        return stored_tables[-1]

    for *extracts, expected in (
        (old_rows, new_rows, [(2, "D", 1, 0, None), (3, "I", 0, 1, None), *updates]),
        ([], unchanged, [(1, "I", 0, 2, None)]),
        ([], [], []),
    ):
        old_df, new_df = [
            make_df(spark, rows, "key bigint, site string, cost double")
            for rows in extracts
        ]
        diff_df = diff_extracts(old_df, new_df, "key", store_changes)
        assert_rows_equal(diff_df, expected)
        assert_rows_equal(stored_tables[-1], build_change_table(diff_df, new_df, "key"))
