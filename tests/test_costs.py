"""Tests for boundary conditions in cost reports."""

import random

import numpy as np
import pytest

from sitegauge.analytics import costs
from tests.compare import assert_rows_equal
from tests.made_up import make_df


def test_class_a_ends_at_exactly_eighty_percent_cumulative_share(spark):
    amounts = [0.4, 0.4, 0.15, 0.03, 0.02]
    classified_df = costs.with_cost_class(
        make_df(spark, [(1, "A", None, None, cost) for cost in amounts], "work_orders")
    )
    assert_rows_equal(classified_df.select("cost", "cost_class"), zip(amounts, "AABCC"))


@pytest.mark.parametrize("whole_cell_rows", [10, 10_000])
def test_detects_drift_within_single_histogram_bin(
    strained_spark, monkeypatch, whole_cell_rows
):
    monkeypatch.setattr(costs, "WHOLE_CELL_ROWS", whole_cell_rows)
    rng = random.Random(10)
    costs_by_year = {
        year: sorted(round(rng.uniform(min_cost, 1001), 2) for _ in range(num_rows))
        for year, min_cost, num_rows in ((2023, 1000, 300), (2024, 1000.3, 200))
    }
    rows = [
        (1, "A", f"{year}-06-01", None, cost)
        for year, amounts in costs_by_year.items()
        for cost in amounts
    ]
    all_costs = costs_by_year[2023] + costs_by_year[2024]
    ecdfs = [
        np.searchsorted(amounts, all_costs, side="right") / len(amounts)
        for amounts in costs_by_year.values()
    ]
    expected = [("A", 2024, 200, 300, float(np.abs(ecdfs[0] - ecdfs[1]).max()), True)]
    assert_rows_equal(
        costs.compute_cost_drift(make_df(strained_spark, rows, "work_orders")), expected
    )
