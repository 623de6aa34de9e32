"""Entity resolution for supplier ids that belong to the same company."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.names import plain_form
from sitegauge.operators.components import connected_components
from sitegauge.operators.lookup import Lookup
from sitegauge.sources.tables import read_table
from sitegauge.storage import checkpoint


def group_duplicate_suppliers(suppliers: DataFrame) -> DataFrame:
    """Return each supplier id with the minimum id and size of its group.

    Groups are the connected components of ids that share a normalized name. Each id is linked only to the
    minimum id with the same name, so the edge count is linear in the number of rows rather than quadratic.
    """
    normalized = F.regexp_replace(plain_form(F.col("name")), " +", " ").alias("plain")
    names = checkpoint(
        suppliers.filter("supplier_id IS NOT NULL").select(
            F.col("supplier_id").alias("node"), normalized
        )
    )
    non_empty_names = names.filter("plain <> ''")
    min_id_by_name = Lookup(
        non_empty_names.groupBy("plain").agg(F.min("node").alias("other")), ["plain"]
    )
    components = connected_components(min_id_by_name.join(non_empty_names))

    members = names.select("node").distinct().join(components, "node", "left")
    members = checkpoint(
        members.selectExpr(
            "node AS supplier_id", "coalesce(component, node) AS component"
        )
    )
    groups = members.groupBy("component").agg(
        F.min("supplier_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return Lookup(groups, ["component"]).join(members).drop("component")


def supplier_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group supplier ids by company to avoid double-counting suppliers."""
    return group_duplicate_suppliers(read_table(spark, data_dir, "supplier_list"))
