"""Tests that the join prefilter never drops a row with a matching join key."""

import pytest

from sitegauge.llm.prefilter import prefilter_by_key


@pytest.mark.parametrize(("words", "most"), [(1 << 20, 1000), (200, 1300), (1, 10_000)])
def test_no_false_negatives_at_any_filter_saturation(spark, monkeypatch, words, most):
    monkeypatch.setattr("sitegauge.llm.prefilter.FILTER_WORDS", words)
    df = spark.range(10_000).selectExpr("id", "struct(id, string(id) AS name) AS key")
    retained_ids = [
        row.id
        for row in prefilter_by_key(df, df.filter("id % 10 = 0"), "key").collect()
    ]
    assert (
        set(retained_ids) >= set(range(0, 10_000, 10))
        and len(set(retained_ids)) == len(retained_ids) <= most
    )
