"""The five standard data quality checks on raw orders and lots. Violations are reported but never fail a run."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.dates import month_label
from sitegauge.operators.facts import build_order_creation_facts, build_lot_facts
from sitegauge.operators.lookup import Lookup
from sitegauge.sources.tables import read_orders_and_lots
from sitegauge.storage import checkpoint

log = logging.getLogger(__name__)

# Predicates that match invalid rows. Neither matches null or NaN values.
NEGATIVE_COST = "cost < 0"
PERCENT_OUT_OF_RANGE = (
    "percent_complete NOT BETWEEN 0 AND 100 AND NOT isnan(percent_complete)"
)

# Orders are grouped into blocks of 64 consecutive ids, with a separate block for null ids. Each block's ids fit in
# a 64-bit bitmap, so the distinct count shuffles one row per block instead of one row per order.
ID_BLOCK = "shiftright(order_id, 6)"
_DISTINCT_IDS_IN_BLOCK = (
    "bit_count(bit_or(shiftleft(1L, int(coalesce(order_id, 0) & 63))))"
)

# Rules in report order, mapping each message to the aggregate expression that counts its violations.
ORDER_RULES = {
    "Nulls in orders.order_id": "count_if(order_id IS NULL)",
    "Nulls in orders.created_at": "count_if(created_at IS NULL)",
    "Duplicated order_id in orders": f"count(*) - {_DISTINCT_IDS_IN_BLOCK}",
    "Negative cost values found": f"count_if({NEGATIVE_COST})",
}
LOT_RULES = {
    "percent_complete out of range 0-100": f"count_if({PERCENT_OUT_OF_RANGE})",
}


def check_rules(
    df: DataFrame,
    rules: Mapping[str, str],
    first_rule_no: int = 1,
    blocks: Sequence[str] = (),
) -> DataFrame:
    """Return one row per rule with its ``violations`` count and ``passed`` flag, scanning ``df`` once.

    Violations are pre-aggregated by the SQL expressions in ``blocks``, then summed.
    """
    counts = [
        F.expr(expr).alias(f"rule_{rule_no}")
        for rule_no, expr in enumerate(rules.values(), first_rule_no)
    ]
    findings = [
        F.struct(
            F.lit(rule_no).alias("rule_no"),
            F.lit(message).alias("message"),
            F.zeroifnull(F.sum(f"rule_{rule_no}")).alias("violations"),
        )
        for rule_no, message in enumerate(rules, first_rule_no)
    ]
    aggregated = (
        df.groupBy(*map(F.expr, blocks))
        .agg(*counts)
        .agg(F.array(*findings).alias("findings"))
    )
    return aggregated.selectExpr("inline(findings)").selectExpr(
        "*", "violations = 0 AS passed"
    )


def quality_report(orders: DataFrame, lots: DataFrame) -> DataFrame:
    """Return the violation counts for the five checks. Null ids count as duplicates of each other."""
    # Some sources store ids as floating point, with NaN for missing values.
    orders = orders.withColumn("order_id", F.col("order_id").try_cast("bigint"))
    order_report = check_rules(orders, ORDER_RULES, blocks=[ID_BLOCK])
    return order_report.union(
        check_rules(lots, LOT_RULES, first_rule_no=len(ORDER_RULES) + 1)
    )


def log_findings(report: DataFrame) -> list[str]:
    """Log the outcome of a report and return the messages of its failing rules, in rule order."""
    failures = sorted(report.filter("NOT passed").collect())
    for finding in failures:
        log.warning("Data quality: %s (%d)", finding.message, finding.violations)
    if not failures:
        log.info("Data quality: all checks passed")
    return [finding.message for finding in failures]


def find_duplicate_order_ids(orders: DataFrame) -> Lookup:
    """Return a lookup of duplicated non-null order ids, each with ``is_repeated`` set to true."""
    counts = orders.filter("order_id IS NOT NULL").groupBy("order_id").count()
    return Lookup(
        counts.filter("count > 1").selectExpr("order_id", "true AS is_repeated"),
        ["order_id"],
    )


def build_quality_scorecard(orders: DataFrame, lots: DataFrame) -> DataFrame:
    """Count the rows that fail each check per site and month. Rows with a null site form their own group."""
    order_checks = {
        "null_ids": "order_id IS NULL",
        "null_created": "created_at IS NULL",
        "duplicate_ids": "is_repeated",
        "negative_costs": NEGATIVE_COST,
    }
    lot_checks = {"percent_out_of_range": PERCENT_OUT_OF_RANGE}

    def flag_violations(
        facts: DataFrame, row_flag: str, checks: dict[str, str]
    ) -> DataFrame:
        flag_exprs = [f"{predicate} AS {name}" for name, predicate in checks.items()]
        return facts.selectExpr("site", "month", f"true AS {row_flag}", *flag_exprs)

    order_flags = flag_violations(
        build_order_creation_facts(
            find_duplicate_order_ids(orders).join(orders, "left")
        ),
        "order_rows",
        order_checks,
    )
    lot_flags = flag_violations(build_lot_facts(lots), "lot_rows", lot_checks)
    violation_cols = [*order_checks, *lot_checks]
    count_cols = ["order_rows", "lot_rows", *violation_cols]
    return (
        order_flags.unionByName(lot_flags, allowMissingColumns=True)
        .groupBy("site", "month")
        .agg(
            *[F.expr(f"count_if({name}) AS {name}") for name in count_cols],
            F.expr(f"count_if({' OR '.join(violation_cols)}) / count(*) AS bad_share"),
        )
        .select(
            "site",
            month_label(F.col("month")).alias("year_month"),
            *count_cols,
            "bad_share",
        )
    )


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five quality checks on raw orders and lots, and log any failures."""
    report = checkpoint(quality_report(*read_orders_and_lots(spark, data_dir)))
    log_findings(report)
    return report


def quality_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the quality checks down by site and month to show where invalid rows come from."""
    return build_quality_scorecard(*read_orders_and_lots(spark, data_dir))
