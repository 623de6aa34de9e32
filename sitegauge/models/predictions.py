"""Predictions for recent orders and lots, from models trained only on earlier data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.dates import time_literal
from sitegauge.models.site_model import SiteModel
from sitegauge.operators.facts import (
    prefilter_before,
    prefilter_since,
    build_lot_facts,
    build_order_facts,
)
from sitegauge.sources.tables import read_lots, read_orders
from sitegauge.storage import new_scratch_path

# Rows that start before this time are used for training; the rest are scored.
SCORING_START = datetime(2025, 1, 1)

# An order's late label is only known this many days after creation. The risk model's training data therefore
# ends two months before scoring starts, and the last two months before the extract are unlabelled.
LATE_AFTER_DAYS = 60
RISK_TRAINING_CUTOFF = datetime(2024, 11, 1)
RISK_LABEL_CUTOFF = datetime(2025, 11, 1)

ORDER_COLUMNS = ("order_id", "site", "created_at", "cost")


def _build_order_features(orders: DataFrame) -> DataFrame:
    """Return facts for orders with a creation time, with log cost as ``feature`` (null unless cost is positive)."""
    dated_orders = build_order_facts(orders).filter("created_ts IS NOT NULL")
    return dated_orders.withColumn("feature", F.expr("if(cents > 0, ln(cost), NULL)"))


def _build_lot_features(lots: DataFrame) -> DataFrame:
    """Return facts for lots with a start time, with progress from 0 to 1 as ``feature`` (null if out of range)."""
    progress = "if(percent_complete BETWEEN 0 AND 100, percent_complete / 100, NULL)"
    return (
        build_lot_facts(lots)
        .filter("start_ts IS NOT NULL")
        .withColumn("feature", F.expr(progress))
    )


def train_lead_time(orders: DataFrame, before: datetime = SCORING_START) -> SiteModel:
    """Train a lead time model on a log scale, so it predicts a typical lead time rather than the mean."""
    training_df = _build_order_features(
        prefilter_before(orders, "created_at", before)
    ).filter("lead_days >= 0")
    return SiteModel.fit(
        training_df.withColumn("outcome", F.log1p("lead_days")),
        "gaussian",
        prior_rows=0.5,
    )


def predict_lead_time(
    model: SiteModel, orders: DataFrame, since: datetime = SCORING_START
) -> DataFrame:
    """Return the actual and predicted lead time of orders created at or after ``since``."""
    scored = model.predict(
        _build_order_features(prefilter_since(orders, "created_at", since))
    )
    return scored.selectExpr(
        *ORDER_COLUMNS,
        "lead_days",
        "expm1(greatest(least(prediction, 50), 0)) AS predicted_days",
    )


def _with_late_label(orders: DataFrame) -> DataFrame:
    on_time = f"completed_ts - created_ts <= INTERVAL {LATE_AFTER_DAYS} DAYS"
    return _build_order_features(orders).withColumn(
        "is_late", F.expr(f"({on_time}) IS NOT TRUE")
    )


def train_late_risk(
    orders: DataFrame, before: datetime = RISK_TRAINING_CUTOFF
) -> SiteModel:
    """Train a model of the probability that an order is not completed on time."""
    training_df = _with_late_label(prefilter_before(orders, "created_at", before))
    return SiteModel.fit(
        training_df.withColumn("outcome", F.expr("double(is_late)")),
        "binomial",
        prior_rows=3,
    )


def predict_late_risk(
    model: SiteModel,
    orders: DataFrame,
    since: datetime = SCORING_START,
    label_cutoff: datetime = RISK_LABEL_CUTOFF,
) -> DataFrame:
    """Score the ``risk`` of orders created at or after ``since``, labelling those created before ``label_cutoff``."""
    scored = model.predict(
        _with_late_label(prefilter_since(orders, "created_at", since))
    )
    was_late = F.when(
        F.col("created_ts") < time_literal(label_cutoff), F.col("is_late")
    )
    return scored.select(
        *ORDER_COLUMNS, was_late.alias("was_late"), F.col("prediction").alias("risk")
    )


def train_defects(lots: DataFrame, before: datetime = SCORING_START) -> SiteModel:
    """Train a model of a lot's defect count given its progress."""
    training_df = _build_lot_features(
        prefilter_before(lots.filter("defects >= 0"), "start_date", before)
    )
    return SiteModel.fit(
        training_df.withColumn("outcome", F.expr("double(defects)")),
        "poisson",
        prior_rows=15,
    )


def predict_defects(
    model: SiteModel, lots: DataFrame, since: datetime = SCORING_START
) -> DataFrame:
    """Return lots started at or after ``since`` with their expected defect count."""
    scored = model.predict(
        _build_lot_features(prefilter_since(lots, "start_date", since))
    )
    return scored.selectExpr(*lots.columns, "prediction AS expected_defects")


def _save_and_reload(spark: SparkSession, model: SiteModel) -> SiteModel:
    path = new_scratch_path(spark, "model")
    model.save(path)
    return SiteModel.load(spark, path)


def lead_time_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a lead time model on historical orders, then score newer orders."""
    orders = read_orders(spark, data_dir)
    return predict_lead_time(_save_and_reload(spark, train_lead_time(orders)), orders)


def late_order_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then score each new order's risk of not being completed within 60 days."""
    orders = read_orders(spark, data_dir)
    return predict_late_risk(_save_and_reload(spark, train_late_risk(orders)), orders)


def defect_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of defects per lot, then score newer lots to benchmark their defect counts."""
    lots = read_lots(spark, data_dir)
    return predict_defects(_save_and_reload(spark, train_defects(lots)), lots)
