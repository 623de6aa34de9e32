"""Recover dates entered in a format that the source systems do not expect."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.functions.dates import format_time, parse_time
from sitegauge.functions.free_dates import parse_date_candidates
from sitegauge.operators.facts import with_timestamp
from sitegauge.operators.lookup import Lookup
from sitegauge.quality.profiles import DATE_COLUMNS, read_dated_tables
from sitegauge.sinks.files import write_and_read_back
from sitegauge.sources.tables import read_table
from sitegauge.storage import checkpoint, new_scratch_path

# Formats used to parse a string without context. If the day/month order is ambiguous, month-first takes precedence.
UNAMBIGUOUS_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "d MMM yyyy",
    "d-MMM-yyyy",
    "MMM d, yyyy",
)
MONTH_FIRST_FORMATS = ("M/d/yyyy", "M.d.yyyy", "M-d-yyyy", "M/d/yy", "M.d.yy", "M-d-yy")
DAY_FIRST_FORMATS = ("d/M/yyyy", "d.M.yyyy", "d-M-yyyy", "d/M/yy", "d.M.yy", "d-M-yy")

_COLUMN_KEYS = ["table_name", "column_name"]

# The site is wrapped in a struct to make the join key null-safe.
_SITE_KEYS = [*_COLUMN_KEYS, "_site"]


def _unpivot_date_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    column_dfs = [
        table.selectExpr(
            f"'{name}' AS table_name",
            f"'{column}' AS column_name",
            "site",
            f"{column} AS date_text",
        )
        for name, table in tables.items()
        for column in DATE_COLUMNS[name]
    ]
    return reduce(DataFrame.union, column_dfs).filter("date_text IS NOT NULL")


def parse_free_form_dates(
    tables: Mapping[str, DataFrame], first_year: int = 1976
) -> DataFrame:
    """Parse each column's distinct date strings independently, returning ``parsed_ts`` and ``row_count`` for each.

    Ambiguous strings such as ``3/4/2025`` are parsed month-first, with the alternative in ``day_first_ts``.
    Two-digit years fall in the 100-year window starting at ``first_year``. Strings that are not valid in any
    supported format yield null.
    """
    date_text = F.col("date_text")
    counts = (
        _unpivot_date_columns(tables)
        .groupBy(*_COLUMN_KEYS, "date_text")
        .agg(F.count("*").alias("row_count"))
    )
    candidates = F.when(
        parse_time(date_text).isNull(),
        parse_date_candidates(date_text, F.lit(first_year)),
    )
    preferred, day_first = [
        F.coalesce(*[F.col("readings")[fmt] for fmt in formats])
        for formats in (UNAMBIGUOUS_FORMATS + MONTH_FIRST_FORMATS, DAY_FIRST_FORMATS)
    ]
    return counts.withColumn("readings", candidates).select(
        *counts.columns,
        F.coalesce(parse_time(date_text), preferred, day_first).alias("parsed_ts"),
        F.when(day_first != preferred, day_first).alias("day_first_ts"),
    )


def infer_date_formats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the :func:`recover_dates` rows, plus one row per column and site for dates in the source format.

    ``format_share`` is the fraction of the site's non-empty strings in that column that use the row's format.
    """
    counts = _count_date_strings(tables)
    valid_by_site = counts.filter("date_text IS NULL").groupBy(
        *_COLUMN_KEYS, "_site.site"
    )
    valid_counts = valid_by_site.agg(F.sum("row_count").alias("row_count")).selectExpr(
        "*", "'yyyy-MM-dd' AS inferred_format", "'source_form' AS decided_by"
    )
    inferred = checkpoint(
        _resolve_date_formats(counts).unionByName(
            valid_counts, allowMissingColumns=True
        )
    )
    inferred = inferred.withColumn(
        "_format", F.struct(*_COLUMN_KEYS, "site", "inferred_format")
    )
    site_window = Window.partitionBy(F.col("_format").dropFields("inferred_format"))
    format_counts = inferred.groupBy("_format").agg(F.sum("row_count").alias("rows"))
    shares = format_counts.select(
        "_format",
        (F.col("rows") / F.sum("rows").over(site_window)).alias("format_share"),
    )
    return Lookup(shares, ["_format"]).join(inferred).drop("_format")


def recover_dates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the inferred format and timestamp of each distinct malformed date string per column and site.

    A string that matches a single format, such as ``31.01.2025``, is parsed with it and counts as a vote for it.
    One that matches several, such as ``03.04.2025``, is resolved by majority vote within its site, then its column.
    ``decided_by`` is ``text``, ``site`` or ``column`` respectively, or ``ambiguous`` or ``not_a_date`` if
    nothing is recovered. A two-digit year resolves to the year closest to the most frequent year among the
    column's valid dates, and is ambiguous if there are none.
    """
    return _resolve_date_formats(_count_date_strings(tables))


def _count_date_strings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per column and site, grouping malformed dates by ``date_text`` and valid ones by ``year``."""
    dates = with_timestamp(
        _unpivot_date_columns(tables).filter("date_text <> ''"), "date_text", "valid"
    ).selectExpr(
        *_COLUMN_KEYS,
        "struct(site) AS _site",
        "if(valid IS NULL, date_text, NULL) AS date_text",
        "year(valid) AS year",
    )
    return checkpoint(
        dates.groupBy(*dates.columns).agg(F.count("*").alias("row_count"))
    )


def _resolve_date_formats(counts: DataFrame) -> DataFrame:
    year_counts = (
        counts.filter("year IS NOT NULL")
        .groupBy(*_COLUMN_KEYS, "year")
        .agg(F.sum("row_count").alias("rows"))
    )
    modal_years = year_counts.groupBy(*_COLUMN_KEYS).agg(
        F.expr("max(struct(rows, year)).year AS usual_year")
    )
    # Safe to broadcast: modal_years has at most one row per date column.
    malformed = checkpoint(
        counts.filter("date_text IS NOT NULL")
        .join(F.broadcast(modal_years), _COLUMN_KEYS, "left")
        .withColumn(
            "readings",
            parse_date_candidates(
                F.col("date_text"), F.expr("coalesce(usual_year, 2000) - 50")
            ),
        )
    )
    candidates = malformed.selectExpr(
        "*",
        "size(readings) = 1 AS is_vote",
        "explode_outer(readings) AS (format, moment)",
    )
    candidates = candidates.drop("readings")
    votes = candidates.filter("is_vote")
    for scope_keys, name in (
        (_SITE_KEYS, "site_votes"),
        (_COLUMN_KEYS, "column_votes"),
    ):
        keys = [*scope_keys, "format"]
        candidates = Lookup(
            votes.groupBy(*keys).agg(F.sum("row_count").alias(name)), keys
        ).join(candidates, "left")

    # Each date string has at most one candidate per format.
    text_window = Window.partitionBy(*_SITE_KEYS, "date_text")
    rank_window = text_window.orderBy(
        F.desc("site_votes"), F.desc("column_votes"), F.desc("format")
    )
    decided_by = """CASE WHEN format IS NULL THEN 'not_a_date'
                         WHEN usual_year IS NULL AND NOT contains(format, 'yyyy') THEN 'ambiguous'
                         WHEN rival IS NULL OR rival.moment = moment THEN 'text'
                         WHEN site_votes > rival.site_votes THEN 'site'
                         WHEN column_votes > rival.column_votes THEN 'column'
                         ELSE 'ambiguous' END"""
    return (
        candidates.fillna({"site_votes": 0, "column_votes": 0})
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn(
            "rival",
            F.lead(F.struct("moment", "site_votes", "column_votes")).over(rank_window),
        )
        .filter("place = 1")
        .withColumn("decided_by", F.expr(decided_by))
        .selectExpr(
            *_COLUMN_KEYS,
            "_site.site",
            "date_text",
            "row_count",
            "if(decided_by <> 'ambiguous', format, NULL) AS inferred_format",
            "if(decided_by <> 'ambiguous', moment, NULL) AS recovered_ts",
            "decided_by",
        )
    )


def repair_dates(table_name: str, df: DataFrame, recovered: DataFrame) -> DataFrame:
    """Rewrite dates found by :func:`recover_dates` in the source format, and flag those rows with ``was_repaired``."""
    repaired = df.withColumns({"_site": F.struct("site"), "was_repaired": F.lit(False)})
    formatted_date = format_time(F.col("recovered_ts")).alias("_repair")
    for column in DATE_COLUMNS[table_name]:
        column_dates = recovered.filter(
            f"table_name = '{table_name}' AND column_name = '{column}' AND recovered_ts IS NOT NULL"
        )
        repairs = column_dates.select(
            F.struct("site").alias("_site"),
            F.col("date_text").alias(column),
            formatted_date,
        )
        repaired = (
            Lookup(repairs, ["_site", column])
            .join(repaired, "left")
            .withColumn("was_repaired", F.expr("was_repaired OR _repair IS NOT NULL"))
            .withColumn(column, F.coalesce("_repair", column))
            .drop("_repair")
        )
    return repaired.select(*df.columns, "was_repaired")


def date_format_inference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the formats of free-form date strings per column and site, and recover their timestamps."""
    return infer_date_formats(read_dated_tables(spark, data_dir))


def free_form_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every date string without an explicit format, and report both results for ambiguous strings."""
    return parse_free_form_dates(read_dated_tables(spark, data_dir))


def _repair_and_write_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = read_table(spark, data_dir, name)
    return write_and_read_back(
        repair_dates(name, df, recover_dates({name: df})),
        new_scratch_path(spark, "repaired"),
    )


def repaired_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders with recoverable dates repaired, so that completed orders no longer count as open."""
    return _repair_and_write_table(spark, data_dir, "work_orders")


def repaired_lots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the production lots with recoverable start dates repaired, so that they no longer fail a run."""
    return _repair_and_write_table(spark, data_dir, "production_lots")
