"""Test column functions against Python and NumPy reference implementations."""

import itertools
import math
import random
import re
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sitegauge.functions import dates, names, numbers
from tests.made_up import (
    INVALID_DATES,
    EDGE_CASE_DATES,
    KNOWN_SITES,
    EDGE_CASE_SITES,
    make_df,
)


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def parse_timestamp_in_python(text):
    if text is None or not re.fullmatch(
        r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?", text, re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def test_parse_time_accepts_only_the_two_source_formats(spark):
    # Fuzz the parser by applying up to three random character edits to valid dates.
    rng = random.Random(1)
    inputs = [
        None,
        "",
        *INVALID_DATES,
        *EDGE_CASE_DATES,
        "02024-1-05",
        "+2024-1-05",
        "2024-1-5 1",
        "2024-01-5T",
        "2024-01   ",
    ]
    for _ in range(8000):
        chars = list(rng.choice(EDGE_CASE_DATES))
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *"0123-- :T+.\tZ"]
            )
        inputs.append("".join(chars))
    assert dict(
        zip(inputs, apply_column_function(spark, dates.parse_time, inputs))
    ) == {text: parse_timestamp_in_python(text) for text in inputs}


def test_strict_parsing_accepts_missing_values_and_rejects_malformed_dates(spark):
    def parse_strict(column):
        return dates.parse_time_strict(column, "created_at")

    assert apply_column_function(spark, parse_strict, [None, "", "2024-02-29"]) == [
        None,
        None,
        datetime(2024, 2, 29),
    ]
    with pytest.raises(
        PySparkException, match="Malformed date in created_at: 2023-02-29"
    ):
        apply_column_function(spark, parse_strict, ["2023-02-29"])


def test_elapsed_days_are_floored_and_ignore_dst(strained_spark):
    start = dates.time_literal(datetime(2024, 3, 30, 23))
    end_times = [
        datetime(2024, 3, 30, 22),
        datetime(2024, 3, 30, 22, 59, 59, 999_999),
        datetime(2024, 3, 31, 1),
        datetime(2024, 3, 31, 23),
        datetime(2024, 4, 1, 22),
        None,
    ]
    days = apply_column_function(
        strained_spark,
        lambda end: dates.elapsed_days(start, end),
        end_times,
        "timestamp_ntz",
    )
    assert days == [-1, -1, 0, 1, 1, None]


def test_round_half_even_matches_numpy(spark):
    values = [
        78.625,
        68.375,
        0.545,
        0.575,
        2.675,
        *(np.arange(-5000, 5000) / 1000).tolist(),
    ]
    rounded = apply_column_function(
        spark, lambda value: numbers.round_half_even(value, 2), values, "double"
    )
    assert rounded[:5] == [78.62, 68.38, 0.55, 0.57, 2.68]
    assert rounded == np.round(values, 2).tolist()


def test_to_cents_returns_exact_whole_cents_and_preserves_fractional_cents(spark):
    amounts = [0.07, 1234.58, -0.29, 0.00125, 1e30, math.nan, math.inf, None]
    assert apply_column_function(spark, numbers.to_cents, amounts, "double") == [
        7,
        123458,
        -29,
        0.125,
        1e32,
        None,
        None,
        None,
    ]


def test_split_cents_parts_sum_exactly_to_input(spark):
    cents = [0.0, 12.5, -123456.0, 2.0**40 + 3.25, 1e25]
    parts = apply_column_function(
        spark,
        lambda value: F.array(*numbers.split_cents(value).values()),
        cents,
        "double",
    )
    assert [math.fsum(split) for split in parts] == cents


def test_names_share_a_pattern_iff_edit_distance_is_one(spark):
    words = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product("a1:\U0001f3ed", repeat=length)
    ]
    patterns = dict(
        zip(
            words,
            map(set, apply_column_function(spark, names.one_edit_patterns, words)),
        )
    )

    def get_deletion_variants(word):
        return [word[:index] + word[index + 1 :] for index in range(len(word))]

    for left, right in itertools.combinations(words, 2):
        is_substitution = (
            len(left) == len(right) and sum(a != b for a, b in zip(left, right)) == 1
        )
        assert bool(patterns[left] & patterns[right]) == (
            is_substitution or left in get_deletion_variants(right)
        ), (left, right)


def test_plain_form_normalizes_case_and_unicode_and_trims_spaces(spark):
    assert apply_column_function(
        spark, names.plain_form, [" SU\u0308D ", "süd", "", None]
    ) == ["süd", "süd", "", None]


def test_file_stems_are_portable_and_distinct(spark):
    sites = {site for site in KNOWN_SITES + EDGE_CASE_SITES if site is not None} | {
        "..",
        "/",
    }
    stems = apply_column_function(spark, names.file_stem, sites)
    assert len(set(stems)) == len(sites)
    assert all(re.fullmatch("[a-z0-9][a-z0-9-]{0,70}", stem) for stem in stems)
