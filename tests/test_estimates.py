"""Test sketch- and sample-based estimates against exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from sitegauge.analytics import estimates
from sitegauge.definitions import with_shared_views
from tests.compare import run_sql, to_sorted_tuples


@pytest.fixture(scope="module")
def orders(setting):
    _, data_dir = setting
    return run_sql(
        with_shared_views("SELECT * FROM typed_orders"), data_dir
    ).to_pandas()


def group_by_site_and_overall(pdf):
    return {None: pdf.dropna(subset="site"), **dict(list(pdf.groupby("site")))}


def test_approximate_quantiles_are_within_rank_tolerance(setting, orders):
    actual = {
        row[:3]: row[3:]
        for row in estimates.approximate_quantiles_job(*setting).collect()
    }
    for site, site_orders in group_by_site_and_overall(orders).items():
        for measure in ("cost", "lead_days"):
            values = np.sort(site_orders[measure][np.isfinite(site_orders[measure])])
            for percentile in (50, 90, 99) if len(values) else ():
                count, estimate = actual.pop((site, measure, percentile))
                ranks = np.flatnonzero(values == estimate) + 1
                assert count == len(values)
                assert (
                    np.abs(ranks - count * percentile / 100).min() <= 0.002 * count + 1
                )
    assert not actual


def test_approximate_distinct_order_counts_are_within_tolerance(setting, orders):
    actual = {
        row[:2]: row[2:] for row in estimates.distinct_orders_job(*setting).collect()
    }
    for site, pdf in group_by_site_and_overall(
        orders.dropna(subset=["order_id", "created_ts"])
    ).items():
        ids_by_month = pdf.order_id.groupby(pdf.year_month)
        ids_by_year = pdf.order_id.groupby(pdf.year_month.str[:4])
        for period, ids in [*ids_by_month, *ids_by_year, ("all", pdf.order_id)]:
            count, estimate = actual.pop((site, period))
            assert count == len(ids)
            assert abs(estimate - ids.nunique()) <= max(2, 0.05 * ids.nunique())
    assert not actual


def test_sampled_kpis_are_within_tolerance_and_exact_for_small_sites(setting, orders):
    actual = {
        row.site: row for row in estimates.kpis_from_sample_job(*setting).collect()
    }
    for site, site_orders in orders.groupby("site"):
        estimate = actual.pop(site)
        lead_days = site_orders.lead_days.dropna()
        sample_size = min(len(site_orders), max(200, math.ceil(len(site_orders) / 20)))
        assert (estimate.row_count, estimate.sample_size) == (
            len(site_orders),
            sample_size,
        )
        error_scale = (
            0 if sample_size == len(site_orders) else 1 / math.sqrt(sample_size)
        )
        assert (
            abs(estimate.completed_share - site_orders.completed_ts.notna().mean())
            <= 2.5 * error_scale + 1e-12
        )
        if lead_days.empty:
            assert estimate.avg_lead_days is None
        else:
            adjusted_std = lead_days.std(ddof=0) / math.sqrt(
                len(lead_days) / len(site_orders)
            )
            assert (
                abs(estimate.avg_lead_days - lead_days.mean())
                <= 8 * adjusted_std * error_scale + 1e-9
            )
    assert not actual


def test_order_sample_is_a_representative_subset(setting):
    _, data_dir = setting
    population = to_sorted_tuples(run_sql("SELECT * FROM work_orders", data_dir))
    sample = to_sorted_tuples(estimates.sample_orders_job(*setting))
    assert len(sample) == round(0.8 * len(population))
    assert not Counter(map(repr, sample)) - Counter(map(repr, population))
    for key_fn in (lambda row: row[1], lambda row: (row[2] or "")[:7]):
        sample_counts = Counter(map(key_fn, sample))
        for group, size in Counter(map(key_fn, population)).items():
            assert size < 100 or abs(
                sample_counts[group] / size - 0.8
            ) <= 2 / math.sqrt(size)
