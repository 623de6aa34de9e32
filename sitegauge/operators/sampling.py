"""Deterministic, exact-size sampling without replacement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitegauge.functions.draws import uniform
from sitegauge.operators.lookup import Lookup, SelectiveLookup
from sitegauge.operators.quantiles import compute_weighted_quantiles
from sitegauge.storage import materialize, materialize_with_metrics

# Numbering is split across tasks for rows with more copies than this.
COPIES_PER_TASK = 10_000

# Oversampling margin: a stratum's expected candidate count exceeds its sample size by this many standard deviations.
SHORTLIST_MARGIN = 6


def with_copy_number(df: DataFrame, row_id: str | None = None) -> DataFrame:
    """Add ``copy_no`` to distinguish duplicate rows, independently of row order and partitioning.

    If ``row_id`` names an integer column, only rows with a null or duplicate id are grouped.
    """
    if row_id:
        duplicate_ids = SelectiveLookup(
            _find_duplicate_ids(df, row_id).withColumn("_repeated", F.lit(True)),
            [row_id],
        )
        flagged = duplicate_ids.join(df, "left")
        is_unique = F.isnotnull(row_id) & F.isnull("_repeated")
        unique_rows = flagged.filter(is_unique).select(*df.columns, F.lit(1))
        return with_copy_number(flagged.filter(~is_unique).select(*df.columns)).union(
            unique_rows
        )
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    counts, metrics = materialize_with_metrics(counts, most=F.max("_copies"))
    chunks = counts.selectExpr("*", "1L AS _first")
    if (metrics["most"] or 0) > COPIES_PER_TASK:
        extra_chunks = counts.filter(f"_copies > {COPIES_PER_TASK}").selectExpr(
            "*",
            f"explode(sequence({COPIES_PER_TASK + 1}L, _copies, {COPIES_PER_TASK})) AS _first",
        )
        # Set the partition count explicitly, or AQE would coalesce this small shuffle into one partition.
        chunks = chunks.unionByName(
            extra_chunks.repartition(
                df.sparkSession.sparkContext.defaultParallelism, "_first"
            )
        )
    copy_numbers = F.expr(
        f"explode(sequence(_first, least(_copies, _first + {COPIES_PER_TASK - 1})))"
    )
    return chunks.select(*df.columns, copy_numbers.alias("copy_no"))


def _find_duplicate_ids(df: DataFrame, row_id: str) -> DataFrame:
    """Return ids that occur more than once. Bitmaps over blocks of 64 ids narrow down the candidates to count.

    Comparing the OR and XOR bitmaps finds ids with an even count. If counting those twice and the rest once does
    not match the block's row count, some id occurs more than twice, and every id in the block is a candidate.
    """
    mask = f"shiftleft(1L, int({row_id} & 63))"
    ids = df.selectExpr(row_id, f"{row_id} & ~63 AS base")
    bitmaps = ids.groupBy("base").agg(
        F.expr(f"bit_or({mask}) AS seen"),
        F.expr(f"bit_or({mask}) ^ bit_xor({mask}) AS even"),
        F.count("*").alias("rows"),
    )
    candidates = bitmaps.selectExpr(
        "base", "if(rows = bit_count(seen) + bit_count(even), even, seen) AS bits"
    )
    candidate_ids = (
        SelectiveLookup(candidates.filter("bits <> 0"), ["base"])
        .join(ids)
        .filter(f"(bits & {mask}) <> 0")
    )
    return (
        candidate_ids.groupBy(row_id)
        .agg(F.count("*").alias("_copies"))
        .filter("_copies > 1")
        .select(row_id)
    )


def mark_sample(
    df: DataFrame,
    id_columns: Sequence[str],
    size: str,
    seed: int,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add a ``sampled`` flag that is true for exactly ``size`` rows per stratum.

    ``id_columns`` must uniquely identify a row and ``strata`` must be non-null. ``size`` is a SQL expression
    over ``total``, the stratum's row count. Sampled rows also get that count as ``stratum_rows`` and the size
    as ``sample_size``. Each row gets a pseudorandom value derived from ``id_columns``, and the rows with the
    lowest values are selected. The cutoff is computed from histograms, which avoids sorting the rows.
    """
    # Without strata, use the floor of the random value (always 0) as the key. A literal would prevent a hash join.
    keys = list(strata) or ["_all"]
    scored = df.withColumn("_draw", uniform(seed, "sample", *id_columns)).withColumn(
        "_all", F.floor("_draw")
    )
    cutoffs = compute_weighted_quantiles(
        scored, keys, "_draw", {"cut": size}, detail=64 if strata else 2_048
    ).selectExpr(
        *keys,
        "value AS _cut",
        "weight AS _tied",
        "goal - below AS _places",
        "total AS stratum_rows",
        "bigint(goal) AS sample_size",
    )
    cutoffs = Lookup(cutoffs, keys, contested=F.expr("count_if(_tied > _places)"))
    flagged = cutoffs.join(scored, "left").withColumn(
        "sampled", F.expr("(_draw <= _cut) IS TRUE")
    )
    if cutoffs.measured["contested"]:
        # In rare cases, more rows tie at the cutoff than the sample needs. Break ties by the id columns.
        tie_rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*id_columns))
        tied = flagged.filter("_draw = _cut").withColumn(
            "sampled", tie_rank <= F.col("_places")
        )
        flagged = flagged.filter("NOT _draw <=> _cut").unionByName(tied)
    return flagged.select(*df.columns, "sampled", "stratum_rows", "sample_size")


def exact_sample(
    df: DataFrame,
    size: str,
    seed: int,
    strata: Sequence[str] = (),
    row_id: str | None = None,
) -> DataFrame:
    """Sample exactly ``size`` rows per stratum, adding ``stratum_rows`` and ``sample_size``.

    Duplicate rows are separate candidates. One scan oversamples using a loose threshold, and the exact sample is
    taken from those candidates. The threshold is raised if a stratum has too few, so it never affects the result.
    See :func:`mark_sample` and :func:`with_copy_number` for the arguments.
    """
    numbered = with_copy_number(df, row_id)
    totals = df.groupBy(*strata).agg(F.count("*").alias("total"))
    sizes = totals.selectExpr(
        *strata, "total AS _rows", f"least(bigint({size}), total) AS _size"
    )
    sizes = Lookup(
        sizes, strata, _rows=F.sum("_rows"), _size=F.expr("coalesce(sum(_size), 0)")
    )
    global_sizes = {
        name: F.lit(sizes.measured[name]).cast("bigint") for name in ("_rows", "_size")
    }
    population = sizes.join(numbered) if strata else numbered.withColumns(global_sizes)

    margin = SHORTLIST_MARGIN
    while True:
        threshold = F.expr(f"_size + {margin} * sqrt(_size + {margin})")
        candidates = materialize(
            population.filter(
                uniform(seed, "sample", *numbered.columns) * F.col("_rows") < threshold
            )
        )
        available_count = (
            candidates.groupBy(*strata, "_size")
            .count()
            .selectExpr("coalesce(sum(least(count, _size)), 0)")
        )
        if available_count.first()[0] == sizes.measured["_size"]:
            break
        margin = 2 * margin + 1
    sample = mark_sample(
        candidates, numbered.columns, "_size", seed, [*strata, "_size"]
    ).filter("sampled")
    return sample.select(
        *df.columns, F.col("_rows").alias("stratum_rows"), "sample_size"
    )


def fraction_size_expr(fraction: float) -> str:
    """Return the ``size`` expression for a fraction of the rows, rounded to the nearest integer."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A sample's share must lie between 0 and 1, not {fraction}")
    return f"rint(total * {fraction}D)"
