"""Incremental refresh of the KPI table from the change feeds."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.numbers import CENT_PARTS, split_cents
from sitegauge.operators.changes import (
    CHANGE_METADATA_SCHEMA,
    CHANGE_ORDER,
    NOT_DELETED,
    in_arrival_batches,
)
from sitegauge.operators.measures import (
    KPIS,
    LOT_TERMS,
    ORDER_TERMS,
    TERMS,
    build_columns_ddl,
    build_kpi_columns,
    build_lot_terms,
    build_order_terms,
    build_term_aggregates,
    with_month_label,
)
from sitegauge.plans.mart import MART_KEY
from sitegauge.session import run_concurrently
from sitegauge.sinks.keyed_table import KeyedTable
from sitegauge.sources.tables import read_orders_and_lots, read_tables
from sitegauge.storage import new_scratch_path


class IncrementalKpis:
    """A KPI table under ``base_dir``, maintained incrementally from batches of order and lot changes.

    Two state tables hold the additive terms of each order and lot. Each batch is upserted into them; the
    replaced terms are then subtracted from their site-months and the new ones added. Every table tracks its
    committed batches, so rerunning a partially applied batch completes it without double counting.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        def build_state_table(name: str, key: str, terms: Iterable[str]) -> KeyedTable:
            schema = f"{key} bigint, site string, month date, {build_columns_ddl(terms)}, {CHANGE_METADATA_SCHEMA}"
            return KeyedTable(spark, f"{base_dir}/{name}", schema, [key])

        self.spark = spark
        self.orders = build_state_table("orders", "order_id", ORDER_TERMS)
        self.lots = build_state_table("lots", "prod_id", LOT_TERMS)
        kpi_schema = f"site string, year_month string, month date, {build_columns_ddl([*KPIS, *TERMS, *CENT_PARTS])}"
        self.kpis = KeyedTable(spark, f"{base_dir}/kpis", kpi_schema, MART_KEY)

    def load(self, orders: DataFrame, lots: DataFrame) -> None:
        """Initialize the table from the extracts. No-op if already initialized."""

        def initialize_state(state_table: KeyedTable, terms: DataFrame) -> DataFrame:
            state_table.replace(terms.filter("site IS NOT NULL"), version=0)
            return state_table.read().withColumn("sign", F.lit(1))

        self._book(
            initialize_state,
            build_order_terms(orders),
            build_lot_terms(lots),
            version=0,
        )

    def apply(
        self, order_changes: DataFrame, lot_changes: DataFrame, batch_no: int
    ) -> None:
        """Apply batch ``batch_no`` (1-based) and rewrite the affected site-months."""

        def upsert_state(state_table: KeyedTable, terms: DataFrame) -> DataFrame:
            state_table.upsert_latest(terms, CHANGE_ORDER, batch_no)
            return state_table.effect_of(batch_no)

        cdc_columns = ["op", *CHANGE_ORDER]
        self._book(
            upsert_state,
            build_order_terms(order_changes, keep=cdc_columns),
            build_lot_terms(lot_changes, keep=cdc_columns),
            batch_no,
        )

    def _book(
        self,
        write_state: Callable[[KeyedTable, DataFrame], DataFrame],
        orders: DataFrame,
        lots: DataFrame,
        version: int,
    ) -> None:
        """Update both state tables with ``write_state`` and apply the signed deltas it returns to the KPIs."""
        if not self.kpis.has(version):
            deltas = run_concurrently(
                self.spark,
                partial(write_state, self.orders, orders),
                partial(write_state, self.lots, lots),
            )
            self.kpis.upsert(
                self._corrected(
                    DataFrame.unionByName(*deltas, allowMissingColumns=True)
                ),
                version,
            )

    def _corrected(self, deltas: DataFrame) -> DataFrame:
        """Return the affected site-months after adding or subtracting ``deltas`` according to their ``sign``."""
        signed_terms = (
            deltas.filter(f"site IS NOT NULL AND {NOT_DELETED}")
            .selectExpr(
                "site", "month", "sign", *[f"sign * {term} AS {term}" for term in TERMS]
            )
            .withColumns(split_cents(F.col("cost_cents")))
        )
        part_sums = [
            F.expr(f"coalesce(sum({part}), 0) AS {part}") for part in CENT_PARTS
        ]
        sums = (
            signed_terms.unionByName(self.kpis.read(), allowMissingColumns=True)
            .groupBy("site", "month")
            .agg(
                *build_term_aggregates(signed_terms),
                *part_sums,
                F.count("sign").alias("corrections"),
            )
            .filter("corrections > 0")
            .withColumn("cost_cents", F.expr(" + ".join(CENT_PARTS)))
        )
        return with_month_label(sums).select(
            "*", *build_kpi_columns([name for name in KPIS if name not in TERMS])
        )

    def current(self) -> DataFrame:
        """Return the stored KPIs for site-months that still have at least one order or lot."""
        return (
            self.kpis.read()
            .filter("order_rows + lot_rows > 0")
            .select(*MART_KEY, *KPIS)
        )


def incremental_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the KPI table and refresh it incrementally from each batch of the change feeds."""
    kpis = IncrementalKpis(spark, new_scratch_path(spark, "kpis"))
    kpis.load(*read_orders_and_lots(spark, data_dir))
    feeds = map(
        in_arrival_batches, read_tables(spark, data_dir, "order_changes", "lot_changes")
    )
    for batch_no, (order_changes, lot_changes) in enumerate(zip(*feeds), 1):
        kpis.apply(order_changes, lot_changes, batch_no)
    return kpis.current()
