"""Classify order changes by effect to explain revisions to published metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.dates import month_start
from sitegauge.functions.numbers import split_cents, from_cents
from sitegauge.operators.changes import CHANGE_ORDER, NOT_DELETED
from sitegauge.operators.facts import build_order_facts
from sitegauge.operators.lookup import SelectiveLookup
from sitegauge.operators.measures import with_month_label
from sitegauge.operators.ordered import with_running_aggregates, max_aggregate
from sitegauge.operators.skew import has_skewed_key
from sitegauge.sources.tables import read_tables

# Each effect is a predicate on the order's state before (old) and after (new) the change. The state is
# null for a deleted or unknown order. One change can have several effects.
_UPDATE_CONDITION = "old IS NOT NULL AND new IS NOT NULL"
EFFECT_CONDITIONS = {
    "entered": "old IS NULL AND new IS NOT NULL",
    "completed": "old.completed_ts IS NULL AND new.completed_ts IS NOT NULL",
    "reopened": f"{_UPDATE_CONDITION} AND old.completed_ts IS NOT NULL AND new.completed_ts IS NULL",
    "repriced": f"{_UPDATE_CONDITION} AND NOT old.cents <=> new.cents",
    "redated": f"{_UPDATE_CONDITION} AND NOT old.created_ts <=> new.created_ts",
    "moved_in": f"{_UPDATE_CONDITION} AND NOT old.site <=> new.site",
    "deleted": "old IS NOT NULL AND new IS NULL",
    "without_effect": "old <=> new",
}


def summarize_change_activity(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Count changes by effect and sum net repricing, per site and change month.

    Each change is compared with the order's previous change, or with its snapshot row if there is none. When
    snapshot rows conflict, the one with the latest completion time is used. Changes are attributed to the
    order's new site, and deletes to its previous site. Null sites form their own group.
    """
    keys = ["order_id"]
    state = F.struct("completed_ts", "cents", "created_ts", "site")
    changes = changes.filter("order_id IS NOT NULL")
    state_after = F.when(F.expr(NOT_DELETED), state).alias("new")
    change_states = build_order_facts(changes.distinct()).select(
        *keys, *CHANGE_ORDER, state_after
    )
    changed_orders = SelectiveLookup(changes.select(*keys).distinct(), keys).join(
        orders, "left_semi"
    )
    # Snapshot states have a null change timestamp, so they sort before all changes.
    snapshot_states = (
        build_order_facts(changed_orders).groupBy(*keys).agg(F.max(state).alias("new"))
    )

    states = change_states.unionByName(snapshot_states, allowMissingColumns=True)
    preceding_aggs = {"previous": max_aggregate(F.struct(*CHANGE_ORDER, "new"))}
    new_cents = split_cents(F.col("new.cents"))
    old_cents = split_cents(F.col("old.cents"))
    effect_counts = (
        with_running_aggregates(
            states,
            keys,
            CHANGE_ORDER,
            before=preceding_aggs,
            split=has_skewed_key(changes, keys),
        )
        .filter("changed_at IS NOT NULL")
        .withColumn("old", F.col("previous.new"))
        .groupBy(
            F.expr("coalesce(new, old).site AS site"),
            month_start(F.col("changed_at")).alias("month"),
        )
        .agg(
            F.count("*").alias("change_count"),
            *[
                F.expr(f"count_if({condition}) AS {effect}")
                for effect, condition in EFFECT_CONDITIONS.items()
            ],
            from_cents(
                sum(F.sum(new_cents[part] - old_cents[part]) for part in new_cents)
            ).alias("net_repricing"),
        )
    )
    return with_month_label(effect_counts).select(
        "site", "year_month", "change_count", *EFFECT_CONDITIONS, "net_repricing"
    )


def change_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders inserted, completed, reopened, repriced, moved and deleted per site and month."""
    return summarize_change_activity(
        *read_tables(spark, data_dir, "work_orders", "order_changes")
    )
