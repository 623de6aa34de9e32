"""Test skew-resistant operators against brute-force references and check partition balance with a hot key."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sitegauge.operators import lookup, quantiles, sampling
from sitegauge.operators.components import connected_components
from sitegauge.operators.facts import prefilter_before, prefilter_since
from sitegauge.operators.lookup import Lookup, SelectiveLookup
from sitegauge.operators.ordered import (
    BLOCK_COLUMN,
    top_n_per_key,
    with_running_aggregates,
    max_aggregate,
    assign_range_blocks,
    min_aggregate,
    total,
)
from sitegauge.operators.skew import has_skewed_key
from sitegauge.sources.tables import read_tables
from sitegauge.storage import materialize
from tests.compare import assert_rows_equal, get_physical_plan, to_sorted_tuples
from tests.made_up import make_df


def get_largest_partition_share(df, partition_col):
    partition_sizes = [
        row["count"] for row in df.groupBy(partition_col).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("column", ["text", "time"])
def test_date_range_filter_is_exact_and_pushed_down(spark, column):
    date_strings = [
        "2024-12-31 23:59:59",
        "2025-01-01",
        "2025-01-01 00:00:00",
        "2025-01-01 00:00:01",
        "2025-01-02",
        None,
    ]
    df = spark.createDataFrame(enumerate(date_strings), "id int, text string")
    df = materialize(df.withColumn("time", F.col("text").cast("timestamp_ntz")))
    for cutoff, split_index in [
        (datetime(2025, 1, 1), 1),
        (datetime(2025, 1, 1, 0, 0, 1), 3),
    ]:
        before_df = prefilter_before(df, column, cutoff)
        since_df = prefilter_since(df, column, cutoff)
        assert_rows_equal(before_df.select("id"), zip(range(split_index)))
        assert_rows_equal(since_df.select("id"), zip(range(split_index, 5)))
        assert f"GreaterThanOrEqual({column}," in get_physical_plan(since_df)


def test_distinguishes_skewed_from_uniform_keys(spark):
    assert not has_skewed_key(spark.range(100_000), ["id"])
    assert has_skewed_key(
        spark.range(100_000).selectExpr("if(id < 10000, NULL, id) AS id"), ["id"]
    )


def test_edge_case_tables_trigger_skew_handling(strained_spark, awkward_dir):
    for df in read_tables(strained_spark, awkward_dir, "work_orders", "order_changes"):
        assert has_skewed_key(df.filter("order_id IS NOT NULL"), ["order_id"])


def test_lookup_is_broadcast_only_within_size_limit(spark, monkeypatch):
    facts = spark.range(100)
    name_lookup = Lookup(
        spark.range(10).selectExpr("id", "repeat('x', 1000) AS name"), ["id"]
    )
    assert name_lookup.measured["byte_count"] > 10_000
    assert "SortMergeJoin" not in get_physical_plan(name_lookup.join(facts))
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 10_000)
    assert "SortMergeJoin" in get_physical_plan(name_lookup.join(facts))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(strained_spark, how):
    key_expr = "CASE WHEN id < 1500 THEN 7 WHEN id > 2000 THEN id END AS key"
    facts = strained_spark.range(3000).selectExpr(key_expr, "id div 2 AS value")
    rows = [(7, "hot"), (7, "again"), (2500, "cold"), (None, "none")]
    labels = make_df(strained_spark, rows, "key bigint, label string")
    assert_rows_equal(
        Lookup(labels, ["key"]).join(facts, how), facts.join(labels, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_lookup_spreads_hot_key_across_partitions(strained_spark, hot_key):
    facts = strained_spark.range(50_000).selectExpr(
        f"if(id < 45000, {hot_key}, id) AS key", "id"
    )
    joined = Lookup(strained_spark.range(10).toDF("key"), ["key"]).join(facts, "left")
    assert get_largest_partition_share(joined, F.spark_partition_id()) < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_selective_lookup_matches_plain_join(spark, monkeypatch, key_type, how):
    # Limit the filter to one saturated block so that it produces many false positives.
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", lookup.FILTER_BLOCK_BYTES)
    key_expr = f"{key_type}(CASE WHEN id < 1500 THEN 7 WHEN id > 2000 THEN id - 2500 END) AS key"
    facts = spark.range(3000).selectExpr(
        "id div 2 AS value", key_expr, "string(id % 2) AS site"
    )
    rows = [
        (7, "0", "hot"),
        (7, "0", "again"),
        (None, "0", "none"),
        *((n, "1", "cold") for n in range(-70, 70)),
    ]
    labels = make_df(spark, rows, "key bigint, site string, label string")
    joined = SelectiveLookup(labels, ["key", "site"]).join(facts, how)
    assert_rows_equal(joined, facts.join(labels, ["key", "site"], how))
    assert ("_filter_word" in get_physical_plan(joined)) == (key_type == "bigint")


@pytest.mark.parametrize("split", [True, False])
def test_running_aggregates_match_brute_force_with_and_without_range_blocks(
    strained_spark, split
):
    rng = random.Random(2)
    keys = ["hot"] * 8 + ["cold", None]
    rows = [
        (rng.choice(keys), position, rng.choice([None, rng.randint(-50, 50)]))
        for position in range(400)
    ]
    df = make_df(strained_spark, rows, "key string, place bigint, value bigint")
    assert (
        get_largest_partition_share(
            assign_range_blocks(df, ["key"], ["place"]), BLOCK_COLUMN
        )
        < 0.3
    )

    preceding_aggs = {"sum": total("value"), "previous": max_aggregate("place")}
    actual = with_running_aggregates(
        df,
        ["key"],
        ["place"],
        preceding_aggs,
        after={"least": min_aggregate("value")},
        split=split,
    )
    expected = []
    for key, position, value in rows:
        preceding = [row for row in rows[:position] if row[0] == key]
        following = [
            row[2]
            for row in rows[position + 1 :]
            if row[0] == key and row[2] is not None
        ]
        prev_position = preceding[-1][1] if preceding else None
        expected.append(
            (
                key,
                position,
                value,
                sum(row[2] or 0 for row in preceding),
                prev_position,
                min(following, default=None),
            )
        )
    assert_rows_equal(actual, expected)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_key(
            spark.range(100).withColumn("key", F.expr("id div 50")), ["key"], ["id"], 5
        )
    )
    assert "row_number(), 5, Partial" in plan.partition("Exchange")[2]


def test_medians_are_exact_for_tightly_clustered_values(spark, monkeypatch):
    # Use few histogram bins per pass so that these small groups need as many passes as very large ones.
    monkeypatch.setattr(quantiles, "FINE_CELLS", 8)
    rng = random.Random(3)
    groups = {
        "crowded": [1000 + rng.random() * 1e-7 for _ in range(500)],
        "repeated": [5.0] * 300 + [rng.uniform(4.9, 5.1) for _ in range(101)],
        "apart": [-1e300, -1.0, 2.0, 1e300],
        "zeros": [0.0, -0.0, 0.0],
        "single": [3.5],
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    medians = to_sorted_tuples(quantiles.exact_median(df, ["key"], "x", "median"))
    assert medians == to_sorted_tuples(
        (key, statistics.median(values), len(values)) for key, values in groups.items()
    )


def test_sample_is_exact_deterministic_and_unbiased_for_duplicates(spark, monkeypatch):
    # Lower the limit so that the duplicate rows below must be split across several tasks.
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 100)
    rows = (
        [("copy", None)] * 701
        + [(None, "copy")] * 300
        + [(str(n), "single") for n in range(1000)]
    )

    def draw_sample(input_rows, num_partitions, seed):
        df = make_df(spark, input_rows, "a string, b string").repartition(
            num_partitions
        )
        return to_sorted_tuples(
            sampling.exact_sample(df, sampling.fraction_size_expr(0.8), seed).select(
                "a", "b"
            )
        )

    first_sample = draw_sample(rows, 1, seed=1)
    assert len(first_sample) == 1601
    assert not Counter(first_sample) - Counter(rows)
    assert abs(first_sample.count(("copy", None)) / 701 - 0.8) < 0.05
    assert draw_sample(rows[::-1], 7, seed=1) == first_sample
    assert draw_sample(rows, 1, seed=2) != first_sample


def test_sample_size_is_exact_when_random_values_tie(spark, monkeypatch):
    monkeypatch.setattr(
        sampling,
        "uniform",
        lambda seed, purpose, id_col: F.floor(F.col(id_col) / 10) / 10,
    )
    flagged_df = sampling.mark_sample(spark.range(100), ["id"], "37", seed=1)
    assert_rows_equal(flagged_df.groupBy("sampled").count(), [(True, 37), (False, 63)])


def test_connected_components_of_chains_stars_and_cycles(spark):
    nodes = random.Random(4).sample(range(10_000), 700)
    chain = nodes[:300]
    star = nodes[300:690]
    cycle = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, edges * 2, "node bigint, other bigint")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(cycle),
        set(chain),
        set(star),
    ]


def test_long_chain_does_not_inflate_plan_size_estimate(spark):
    components = connected_components(
        spark.range(3_000).selectExpr("id AS node", "id + 1 AS other")
    )
    assert [
        row["count"] for row in components.groupBy("component").count().collect()
    ] == [3_001]
    estimated_bytes = (
        components._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert int(str(estimated_bytes)) < 10**500


def test_undersized_candidate_set_is_expanded_to_yield_the_same_sample(
    spark, monkeypatch
):
    df = spark.range(2_000).selectExpr("id", "id % 20 AS stratum")
    expected = to_sorted_tuples(sampling.exact_sample(df, "7", 1, ["stratum"]))
    monkeypatch.setattr(sampling, "SHORTLIST_MARGIN", 0)
    assert (
        to_sorted_tuples(sampling.exact_sample(df, "7", 1, ["stratum"])) == expected
        and len(expected) == 140
    )
