"""Tests for overlap detection within an array of spans."""

import itertools
import math

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import flatten, struct, transform

from tallyhall.functions.spans import find_later_overlaps
from tests.support import evaluate_column_function

SPANS = st.builds(
    lambda start, days: {
        "first_day": start,
        "last_day": None if days is None else start + days,
    },
    st.integers(0, 30),
    st.none() | st.integers(0, 6),
)


def overlapping_pairs(spans):
    def pair_with_overlaps(span, index):
        later_overlaps = find_later_overlaps(spans, index)
        return transform(
            later_overlaps, lambda s: struct(span.alias("earlier"), s.alias("later"))
        )

    return flatten(transform(spans, pair_with_overlaps))


@given(st.lists(st.lists(SPANS, max_size=20), min_size=10))
def test_overlapping_pairs_match_brute_force(spark, span_lists):
    span_lists = [
        sorted(spans, key=lambda span: span["first_day"]) for spans in span_lists
    ]
    expected = [
        [
            {"earlier": a, "later": b}
            for a, b in itertools.combinations(spans, 2)
            if b["first_day"] <= (math.inf if a["last_day"] is None else a["last_day"])
        ]
        for spans in span_lists
    ]
    input_type = "array<struct<first_day: int, last_day: int>>"
    assert evaluate_column_function(
        spark, overlapping_pairs, input_type, [*span_lists, None]
    ) == [*expected, None]
