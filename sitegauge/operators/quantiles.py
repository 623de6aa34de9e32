"""Exact quantiles per key, without sorting or shuffling the input rows.

Each pass builds a histogram to find the bucket containing the target rank. The next pass refines only that
bucket, until it holds a single distinct value. Only histogram buckets are shuffled, and their number per
key is bounded, so the algorithm is insensitive to skew. It typically takes two or three passes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitegauge.functions.numbers import signed_log
from sitegauge.operators.lookup import Lookup

# Buckets per range in each refinement pass. A range with at most this many rows gets one per distinct value.
FINE_CELLS = 8192

_BUCKET_AGGREGATES = (
    "min(value) AS low",
    "max(value) AS high",
    "count(*) AS size",
    "sum(row_weight) AS weight",
)


def compute_weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    targets: Mapping[str, str],
    weight: str = "1L",
    detail: int = 16,
) -> DataFrame:
    """Return, for each key and target, the smallest value whose cumulative weight reaches the target.

    ``value`` and ``weight`` are SQL expressions over ``df``; values must be finite, weights positive and
    keys non-null. Each target is a SQL expression over ``total``, the key's total weight. The result contains
    the keys, ``goal_name`` and ``goal`` (the target), ``total``, ``value``, its ``weight`` and ``below`` (the
    weight of all smaller values). Targets of 0 or less produce no row. The initial histogram is log-scaled,
    with ``detail`` buckets per factor of e.
    """
    values = df.selectExpr(
        *keys, f"double({value}) AS value", f"{weight} AS row_weight"
    )
    bucket_aggs = [F.expr(aggregate) for aggregate in _BUCKET_AGGREGATES]
    target_entries = ", ".join(
        f"'{name}', double({target})" for name, target in targets.items()
    )
    buckets = (
        values.groupBy(
            *keys, F.floor(signed_log(F.col("value")) * detail).alias("cell")
        )
        .agg(*bucket_aggs)
        .withColumn("total", F.sum("weight").over(Window.partitionBy(*keys)))
        .selectExpr(
            "*", "0 AS below", f"explode(map({target_entries})) AS (goal_name, goal)"
        )
    )
    refined_bucket = F.expr(
        f"if(size <= {FINE_CELLS} OR low = high, value, floor((value - low) / (high - low) * {FINE_CELLS}))"
    )
    while True:
        ranges = Lookup(
            _find_target_buckets(buckets, keys),
            keys,
            undecided=F.expr("count_if(low < high)"),
        )
        if not ranges.measured["undecided"]:
            return ranges.rows.selectExpr(
                *keys, "goal_name", "goal", "total", "low AS value", "weight", "below"
            )
        buckets = (
            ranges.join(values)
            .filter("value BETWEEN low AND high")
            .groupBy(
                *keys,
                "goal_name",
                "goal",
                "total",
                "below",
                refined_bucket.alias("cell"),
            )
            .agg(*bucket_aggs)
        )


def _find_target_buckets(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last bucket of each histogram whose preceding cumulative weight is below the target."""
    window = Window.partitionBy(*keys, "goal_name").orderBy("low")
    preceding_weight = F.sum("weight").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        cells.withColumn("below", F.col("below") + F.zeroifnull(preceding_weight))
        .withColumn("next_below", F.lead("below").over(window))
        .filter("below < goal AND (next_below IS NULL OR next_below >= goal)")
        .select(
            *keys,
            "goal_name",
            "goal",
            "total",
            "below",
            "low",
            "high",
            "size",
            "weight",
        )
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Return the median of ``value`` per key as ``name``, plus ``value_count``. Even counts average the middle two."""
    middle = compute_weighted_quantiles(
        df, keys, value, {"lower": "(total + 1) div 2", "upper": "total div 2 + 1"}
    )
    return middle.groupBy(*keys).agg(
        F.avg("value").alias(name), F.max("total").alias("value_count")
    )
