"""Quarantine invalid orders with reason codes, or cleanse them for reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.operators.facts import build_order_facts
from sitegauge.operators.ordered import top_n_per_key
from sitegauge.plans.mart import order_kpis
from sitegauge.quality.checks import NEGATIVE_COST, find_duplicate_order_ids
from sitegauge.quality.sites import conform_sites
from sitegauge.sinks.files import write_and_read_back
from sitegauge.sources.tables import read_orders, read_tables
from sitegauge.storage import new_scratch_path

# Quarantine reason codes and their predicates, in output order.
QUARANTINE_REASONS = {
    "null_id": "order_id IS NULL",
    "null_created": "created_at IS NULL",
    "duplicate_id": "is_repeated",
    "negative_cost": NEGATIVE_COST,
    "null_site": "site IS NULL",
    "bad_created": "created_at IS NOT NULL AND created_ts IS NULL",
    "bad_completed": "completed_at <> '' AND completed_ts IS NULL",
    "ends_before_start": "completed_ts < created_ts",
}


def classify_orders(orders: DataFrame) -> DataFrame:
    """Add comma-separated ``reasons`` and a ``destination`` (clean or quarantine) to every order."""
    facts = build_order_facts(find_duplicate_order_ids(orders).join(orders, "left"))
    reasons = [
        F.expr(f"if({predicate}, '{reason}', NULL)")
        for reason, predicate in QUARANTINE_REASONS.items()
    ]
    return facts.select(
        *orders.columns, F.concat_ws(",", *reasons).alias("reasons")
    ).withColumn("destination", F.expr("if(reasons = '', 'clean', 'quarantine')"))


def quarantine_orders(orders: DataFrame, path: str) -> DataFrame:
    """Overwrite the ``destination=clean`` and ``destination=quarantine`` partitions under ``path`` in one pass."""
    return write_and_read_back(
        classify_orders(orders), path, partition_by=["destination"]
    )


def cleanse_orders(orders: DataFrame, teams: DataFrame) -> DataFrame:
    """Return deduplicated orders that have an id, a valid creation date, no negative cost and a known site.

    Site names are standardized to the spelling in ``teams``. Deduplication keeps the row with the latest
    completion time, breaking ties by highest cost, earliest creation time, then site name.
    """
    valid_orders = orders.filter(
        f"order_id IS NOT NULL AND ({NEGATIVE_COST}) IS NOT TRUE"
    )
    facts = build_order_facts(conform_sites(valid_orders, teams)).filter(
        "created_ts IS NOT NULL"
    )
    order_by = [
        F.desc_nulls_last("completed_ts"),
        F.desc_nulls_last("cents"),
        "created_ts",
        "site",
    ]
    return top_n_per_key(facts, ["order_id"], order_by, 1).select(*orders.columns)


def orders_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw orders into clean and quarantined rows, recording the reasons for each quarantined row."""
    return quarantine_orders(
        read_orders(spark, data_dir), new_scratch_path(spark, "triage")
    )


def cleansed_order_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleansed orders and return their monthly KPIs."""
    cleansed = cleanse_orders(
        *read_tables(spark, data_dir, "work_orders", "site_teams")
    )
    return order_kpis(
        write_and_read_back(cleansed, new_scratch_path(spark, "cleansed-orders"))
    )
