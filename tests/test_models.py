"""Test fitted models against brute-force references, synthetic ground truth and holdout data."""

import itertools
import json
import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from sitegauge.definitions import with_shared_views
from sitegauge.models import anomalies, baseline, effects, forecast, peers, predictions
from sitegauge.sources.tables import read_orders
from tests.compare import assert_rows_equal, run_sql, to_sorted_tuples
from tests.made_up import make_df


def query(sql, data_dir):
    return run_sql(with_shared_views(sql), data_dir).to_pandas()


def sigma_clip_reference(site, costs):
    inliers, iterations = np.asarray(costs), 0
    while (
        is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std() * (1 + 1e-12)
    ).any():
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return (
        site,
        len(inliers),
        len(costs) - len(inliers),
        iterations,
        *map(float, (inliers.mean(), inliers.min(), inliers.max())),
    )


def test_cost_baseline_matches_sigma_clipping_reference(setting):
    _, data_dir = setting
    costs = query("SELECT site, cost FROM work_orders WHERE isfinite(cost)", data_dir)
    expected = [
        sigma_clip_reference(site, values)
        for site, values in costs.groupby("site").cost
    ]
    assert_rows_equal(baseline.cost_baseline_job(*setting), expected)


def test_sigma_clipping_handles_edge_case_distributions(spark):
    rng = random.Random(5)
    costs_by_site = {
        "on the limit": [0.1] * 9 + [7.3],
        "equal": [0.1] * 50,
        "one at a time": [1.0] * 20 + [10.0**power for power in range(2, 140)],
        "crowded": [5000 + rng.lognormvariate(0, 2) * 1e-6 for _ in range(3000)],
        "both tails": [rng.gauss(0, 1) / rng.random() for _ in range(3000)],
    }
    rows = [
        (None, site, None, None, cost)
        for site, costs in costs_by_site.items()
        for cost in costs
    ]
    actual = baseline.compute_clipped_cost_baseline(make_df(spark, rows, "work_orders"))
    assert_rows_equal(
        actual,
        [sigma_clip_reference(site, costs) for site, costs in costs_by_site.items()],
    )


def assert_least_squares(site_months):
    design_matrix = pd.get_dummies(site_months[["site", "year_month"]]).to_numpy(float)
    sqrt_weights = np.sqrt(site_months.order_count.to_numpy())
    coefficients = np.linalg.lstsq(
        design_matrix * sqrt_weights[:, None], site_months.avg_lead_days * sqrt_weights
    )[0]
    assert np.abs(design_matrix @ coefficients - site_months.expected_days).max() < 6e-7


def test_effects_match_dense_least_squares(setting):
    _, data_dir = setting
    site_months = effects.site_month_effects_job(*setting).toArrow()
    expected_sql = "SELECT site, year_month, count(*), avg(lead_days) FROM dated_orders WHERE lead_days >= 0 GROUP BY ALL"
    assert_rows_equal(
        site_months.drop_columns("expected_days"),
        run_sql(with_shared_views(expected_sql), data_dir),
    )
    assert_least_squares(site_months.to_pandas())


@pytest.mark.parametrize("months_at_once", [2, 500])
def test_effects_handle_sites_with_disjoint_months(spark, monkeypatch, months_at_once):
    monkeypatch.setattr(effects, "MONTHS_AT_ONCE", months_at_once)
    lead_times = {
        ("A", 1): 3,
        ("A", 2): 9,
        ("B", 1): 20,
        ("B", 2): 4,
        ("B", 3): 1,
        ("C", 7): 5,
        ("C", 8): 25,
        ("D", 12): 0,
    }
    rows = [
        (1, site, str(date(2024, month, 1)), str(date(2024, month, 1 + lead_days)), 1.0)
        for (site, month), lead_days in lead_times.items()
    ]
    assert_least_squares(
        effects.site_month_effects(
            make_df(spark, rows + rows[:1], "work_orders")
        ).toPandas()
    )


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def assert_clusters_converged(sites):
    """Check cluster numbering and that each site is assigned to its nearest centroid; return standardised features."""
    features = sites[list(peers.PROFILE_FEATURES)]
    points = ((features - features.mean()) / features.std(ddof=0)).fillna(0).to_numpy()
    assert sites.groupby("peer_group").site.min().sort_values().index.tolist() == [
        1,
        2,
        3,
        4,
    ]
    centroids = np.array(
        [points[sites.peer_group == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) + 1
        == sites.peer_group
    ).all()
    return points


def test_peer_groups_match_sql_profiles_and_converge_on_sample_data(spark, sample_dir):
    sites = peers.peer_groups_job(spark, sample_dir).toArrow()
    expected_sql = """
        SELECT site, avg(lead_days) FILTER (lead_days >= 0), median(cost) FILTER (amount > 0),
               avg(defects) FILTER (defects >= 0)
        FROM (FROM typed_orders UNION ALL BY NAME FROM typed_lots) WHERE site IS NOT NULL GROUP BY site
        HAVING count(*) FILTER (lead_days >= 0) >= 30 AND count(*) FILTER (amount > 0) >= 30
           AND count(*) FILTER (defects >= 0) >= 30
    """
    assert_rows_equal(
        sites.drop_columns("peer_group"),
        run_sql(with_shared_views(expected_sql), sample_dir),
    )
    assert_clusters_converged(sites.to_pandas())


def make_profiles_df(spark, profiles):
    rows = [(f"site {index}", *profile) for index, profile in enumerate(profiles)]
    return make_df(
        spark,
        rows,
        "site string, avg_lead_days double, median_cost double, defects_per_lot double",
    )


def test_peer_groups_reach_the_global_optimum_on_small_input(spark):
    rng = random.Random(6)
    sites = peers.assign_peer_groups(
        make_profiles_df(spark, [(rng.random(), rng.random(), 0.5) for _ in range(7)])
    ).toPandas()
    points = assert_clusters_converged(sites)
    min_wcss = min(
        within_cluster_sum_of_squares(points, np.array((0, *labels)))
        for labels in itertools.product(range(4), repeat=6)
    )
    assert within_cluster_sum_of_squares(
        points, sites.peer_group.to_numpy()
    ) == pytest.approx(min_wcss)


def test_peer_groups_converge_without_well_separated_clusters(spark):
    rng = random.Random(7)
    profiles = [(rng.random(), rng.random(), rng.random()) for _ in range(60)]
    assert_clusters_converged(
        peers.assign_peer_groups(make_profiles_df(spark, profiles)).toPandas()
    )


def test_outliers_in_large_input_form_singleton_clusters(spark):
    profiles = np.vstack(
        [np.random.default_rng(0).random((20_000, 3)), 300 * np.eye(3)]
    )
    sites = peers.assign_peer_groups(
        make_profiles_df(spark, profiles.tolist())
    ).toPandas()
    assert sorted(sites.peer_group.value_counts()) == [1, 1, 1, 20_000]


def test_two_distinct_profiles_form_two_clusters(spark):
    sites = peers.assign_peer_groups(
        make_profiles_df(spark, [(2.0, 1.0, 1.0), (1.0, 1.0, 1.0)] * 3)
    )
    assert [row[-1] for row in to_sorted_tuples(sites)] == [1, 2] * 3


def test_lead_time_model_outperforms_site_median_baseline(spark, sample_dir):
    scored = (
        predictions.lead_time_prediction_job(spark, sample_dir)
        .toPandas()
        .query("lead_days >= 0")
    )
    train_pdf = query(
        "SELECT * FROM typed_orders WHERE created_ts < '2025-01-01' AND lead_days >= 0",
        sample_dir,
    )
    medians = scored.site.map(train_pdf.groupby("site").lead_days.median()).fillna(
        train_pdf.lead_days.median()
    )
    assert (scored.predicted_days - scored.lead_days).abs().mean() < 0.9 * (
        medians - scored.lead_days
    ).abs().mean()


def test_late_risk_model_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    scored = (
        predictions.late_order_risk_job(spark, sample_dir)
        .toPandas()
        .dropna(subset="was_late")
    )
    is_late = scored.was_late.astype(bool)
    roc_auc = (scored.risk.rank()[is_late].mean() - (is_late.sum() + 1) / 2) / (
        ~is_late
    ).sum()
    assert roc_auc >= 0.8
    assert abs(scored.risk.mean() - is_late.mean()) <= 0.05


def test_defect_model_outperforms_global_mean_baseline(spark, sample_dir):
    scored = (
        predictions.defect_prediction_job(spark, sample_dir)
        .toPandas()
        .query("defects >= 0")
    )
    train_pdf = query(
        "SELECT defects FROM typed_lots WHERE start_ts < '2025-01-01' AND defects >= 0",
        sample_dir,
    )

    def compute_deviance(predicted):
        return (
            scored.defects * np.log(scored.defects.clip(lower=1) / predicted)
            - scored.defects
            + predicted
        ).mean()

    assert compute_deviance(scored.expected_defects) < 0.92 * compute_deviance(
        train_pdf.defects.mean()
    )


@pytest.mark.parametrize(
    ("job", "highest", "stated"),
    [
        (
            predictions.lead_time_prediction_job,
            1000,
            "order_id, site, created_at, cost, lead_days FROM orders",
        ),
        (
            predictions.late_order_risk_job,
            1,
            """order_id, site, created_at, cost, CASE WHEN created_ts < '2025-11-01'
               THEN coalesce(completed_ts > created_ts + INTERVAL 60 DAY, true) END FROM orders""",
        ),
        (
            predictions.defect_prediction_job,
            60,
            "prod_id, site, start_date, percent_complete, defects FROM lots",
        ),
    ],
    ids=["lead time", "risk", "defects"],
)
def test_every_holdout_row_has_a_prediction_within_bounds(
    spark, awkward_dir, job, highest, stated
):
    scored = to_sorted_tuples(job(spark, awkward_dir))
    holdout_ctes = """WITH orders AS (FROM typed_orders WHERE created_ts >= '2025-01-01'),
                    lots AS (FROM typed_lots WHERE start_ts >= '2025-01-01')"""
    assert_rows_equal(
        [row[:-1] for row in scored],
        run_sql(with_shared_views(f"{holdout_ctes} SELECT {stated}"), awkward_dir),
    )
    assert all(0 < row[-1] < highest for row in scored)


@pytest.mark.parametrize("history", [0, 1, 40])
def test_predictions_are_valid_with_little_or_no_training_data(spark, history):
    train_rows = [
        (n, "A", f"2024-{n % 10 + 1:02}-01", "2024-11-01", None) for n in range(history)
    ]
    orders = make_df(
        spark, [*train_rows, (99, "Unseen", "2025-03-01", None, 5.0)], "work_orders"
    )
    (lead_time_row,) = predictions.predict_lead_time(
        predictions.train_lead_time(orders), orders
    ).collect()
    (risk_row,) = predictions.predict_late_risk(
        predictions.train_late_risk(orders), orders
    ).collect()
    assert 0 <= lead_time_row.predicted_days < math.inf and 0 <= risk_row.risk <= 1


def test_predictions_are_finite_with_extreme_defect_counts(spark):
    rng = random.Random(9)
    train_rows = [
        (
            n,
            rng.choice("ABCDE"),
            f"2024-{rng.randint(1, 12):02}-15",
            rng.choice([0, 50, 100, None]),
            defects,
        )
        for n, defects in enumerate([0, 1, 2, 2**40] * 40)
    ]
    lots = make_df(
        spark, [*train_rows, (0, "A", "2025-03-01", 50, None)], "production_lots"
    )
    (scored,) = predictions.predict_defects(
        predictions.train_defects(lots), lots
    ).collect()
    assert 0 < scored.expected_defects < math.inf


def test_forecast_outperforms_trailing_12_month_mean(spark, sample_dir):
    forecasts = forecast.order_volume_forecast_job(spark, sample_dir).toPandas()
    orders = query(
        "SELECT site, year_month FROM dated_orders WHERE order_id IS NOT NULL",
        sample_dir,
    )
    assert (
        np.isfinite(forecasts.forecast_orders).all()
        and (forecasts.forecast_orders >= 0).all()
    )
    for origin, pdf in forecasts.groupby("origin"):
        assert pdf.site.value_counts().to_dict() == dict.fromkeys(
            orders.site[orders.year_month <= origin], 6
        )
    assert forecasts.query("origin == '2025-12'").actual_orders.isna().all()

    backtest = forecasts.query("origin == '2025-06'")
    volumes = orders.value_counts()
    assert backtest.actual_orders.tolist() == [
        volumes.get(key, 0) for key in zip(backtest.site, backtest.year_month)
    ]
    monthly_means = (
        orders[orders.year_month.between("2024-07", "2025-06")].site.value_counts() / 12
    )
    baseline_error = (
        (backtest.site.map(monthly_means).fillna(0) - backtest.actual_orders)
        .abs()
        .sum()
    )
    assert (
        backtest.forecast_orders - backtest.actual_orders
    ).abs().sum() < 0.9 * baseline_error


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    orders = read_orders(spark, awkward_dir)
    with_future_data, without_future_data = [
        forecast.forecast_order_volume(df, ["2025-06"])
        for df in (orders, orders.where("created_at < '2025-07'"))
    ]
    assert_rows_equal(with_future_data, without_future_data)


def test_flags_injected_anomalies_but_not_seasonality_or_incomplete_months(spark):
    rng = random.Random(8)
    as_of = datetime(2025, 1, 1)
    orders, lots = [], []
    for site, month in itertools.product(range(8), range(1, 13)):
        start_date = date(2024, month, 1)
        for _ in range(rng.randint(50, 70) // (2 if month == 8 else 1)):
            lead_days = round(
                rng.uniform(10, 30) * (1 + site) * (3 if month == 12 else 1)
            )
            completed_at = (
                str(start_date + timedelta(days=lead_days))
                if rng.random() < 0.8
                else None
            )
            completed_at = (
                completed_at
                if completed_at and completed_at < str(as_of.date())
                else None
            )
            orders.append(
                (
                    len(orders),
                    f"S{site}",
                    str(start_date),
                    completed_at,
                    round(rng.uniform(500, 1500), 2),
                )
            )
            defects = rng.randint(0, 2) + 4 * ((site, month) == (5, 9))
            lots.append(
                (len(lots), f"S{site}", str(start_date), rng.randint(50, 100), defects)
            )
    orders.append((-1, "S2", "2024-03-09", None, 250_000.0))
    orders = [order for order in orders if order[1:3] != ("S3", "2024-05-01")]
    small_site_costs = {"01": 900.0, "02": 1100.0, "03": 9_000_000.0}
    orders += [
        (-2, "Small", f"2024-{month}-01", f"2024-{month}-28", cost)
        for month, cost in small_site_costs.items()
    ]

    tables = make_df(spark, orders, "work_orders"), make_df(
        spark, lots, "production_lots"
    )
    explanations = anomalies.explain_anomalies(*tables, as_of=as_of)
    top_examples = {
        (row.site, row.year_month, row.measure): row
        for row in explanations.collect()
        if row.example_no in (1, None)
    }
    assert {key for key, row in top_examples.items() if row.finding == "unusual"} == {
        ("S2", "2024-03", "avg_cost"),
        ("S3", "2024-05", "orders_count"),
        ("S5", "2024-09", "defects_per_lot"),
        ("Small", "2024-03", "avg_cost"),
    }
    assert top_examples["S0", "2024-12", "completion_rate"].finding == "not_settled"
    assert top_examples["S2", "2024-03", "avg_cost"].row_id == -1
    assert top_examples["S5", "2024-09", "defects_per_lot"].expected == pytest.approx(
        1, abs=0.2
    )


def test_every_site_month_has_an_anomaly_score(spark, sample_dir):
    scores = {
        row[:2]: row
        for row in anomalies.anomaly_scores_job(spark, sample_dir).collect()
    }
    site_months = query("SELECT DISTINCT site, year_month FROM dated_rows", sample_dir)
    assert set(site_months.itertuples(index=False)) < scores.keys()
    assert all(row.anomaly_score is not None or row.unscored for row in scores.values())
    assert (
        0 < np.mean([(row.anomaly_score or 0) >= 4 for row in scores.values()]) < 0.05
    )


def test_model_fallback_reason_is_saved_and_logged(spark, tmp_path, caplog):
    orders = make_df(
        spark,
        [(n, "A", "2024-01-01", f"2024-01-0{n}", None) for n in (2, 3)],
        "work_orders",
    )
    predictions.train_lead_time(orders).save(str(tmp_path))
    assert (
        json.loads((tmp_path / "model.json").read_text())["fallback_reason"]
        in caplog.text
    )
