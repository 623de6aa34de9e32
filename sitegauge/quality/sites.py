"""Match free-text site names to known sites, defined as those that have a team."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.names import one_edit_patterns, plain_form
from sitegauge.operators.lookup import Lookup
from sitegauge.sources.tables import read_tables
from sitegauge.storage import checkpoint_with_metrics


def _with_normalized_site(sites: DataFrame) -> DataFrame:
    return sites.withColumn("plain", plain_form(F.col("site")))


def _distinct_sites(df: DataFrame) -> DataFrame:
    return df.select("site").filter("site IS NOT NULL").distinct()


def _get_canonical_sites(known_sites: DataFrame) -> DataFrame:
    """Return the lexicographically first known site for each normalized name."""
    return known_sites.groupBy("plain").agg(F.min("site").alias("known_site"))


def conform_sites(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Replace ``site`` with the known site that has the same normalized name, and drop unmatched rows."""
    canonical_sites = _get_canonical_sites(
        _with_normalized_site(_distinct_sites(teams))
    )
    matches = (
        _with_normalized_site(_distinct_sites(df))
        .join(canonical_sites, "plain", "left")
        .drop("plain")
    )
    conformed = Lookup(matches, ["site"]).join(df).filter("known_site IS NOT NULL")
    return conformed.withColumn("site", F.col("known_site")).select(*df.columns)


def audit_site_names(
    orders: DataFrame, lots: DataFrame, staff: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return every site name in use with its row counts and best-matching known site.

    ``match_kind`` is ``exact``, ``spelling`` (same normalized name), ``near`` (edit distance 1) or ``unknown``.
    """
    tables = {
        "order_rows": orders,
        "lot_rows": lots,
        "staff_rows": staff,
        "team_rows": teams,
    }
    site_records = [
        table.select("site", F.lit(origin).alias("origin"))
        for origin, table in tables.items()
    ]
    site_records = reduce(DataFrame.union, site_records).filter("site IS NOT NULL")
    counts = [F.expr(f"count_if(origin = '{origin}') AS {origin}") for origin in tables]
    site_counts, max_lengths = checkpoint_with_metrics(
        _with_normalized_site(site_records.groupBy("site").agg(*counts)),
        known=F.expr("coalesce(max(if(team_rows > 0, length(plain), 0)), 0)"),
        other=F.expr("coalesce(max(if(team_rows = 0, length(plain), 0)), 0)"),
    )

    # The pattern count is proportional to name length, so skip names that are too long to have a fuzzy match.
    candidates = site_counts.filter(
        F.length("plain") <= min(max_lengths["known"], max_lengths["other"]) + 1
    )
    patterns = candidates.withColumn(
        "pattern", F.explode(one_edit_patterns(F.col("plain")))
    )
    known_patterns = (
        patterns.filter("team_rows > 0")
        .groupBy("pattern")
        .agg(F.min("site").alias("near_site"))
    )
    fuzzy_matches = (
        patterns.filter("team_rows = 0")
        .join(known_patterns, "pattern")
        .groupBy("site")
        .agg(F.min("near_site").alias("near_site"))
    )
    return (
        site_counts.filter("order_rows + lot_rows + staff_rows > 0")
        .join(
            _get_canonical_sites(site_counts.filter("team_rows > 0")), "plain", "left"
        )
        .join(fuzzy_matches, "site", "left")
        .selectExpr(
            "site",
            "order_rows",
            "lot_rows",
            "staff_rows",
            """CASE WHEN team_rows > 0 THEN 'exact'
                    WHEN known_site IS NOT NULL THEN 'spelling'
                    WHEN near_site IS NOT NULL THEN 'near'
                    ELSE 'unknown' END AS match_kind""",
            "if(team_rows > 0, site, coalesce(known_site, near_site)) AS known_site",
        )
    )


def site_name_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a site's KPIs across groups, and suggest a known site for each."""
    return audit_site_names(
        *read_tables(
            spark, data_dir, "work_orders", "production_lots", "staff", "site_teams"
        )
    )
