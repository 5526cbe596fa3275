"""Tests for exact arithmetic on monetary amounts."""

import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given
from hypothesis import strategies as st

from tallyhall.functions.money import mean_sort_key, rounded_quotient, two_places
from tests.support import evaluate_column_function

TOTALS = st.integers(-(10**17), 10**17).map(lambda cents: Decimal(cents).scaleb(-2))
TOTALS_AND_COUNTS = st.lists(st.tuples(TOTALS, st.integers(1, 10**17)), min_size=20)


def test_two_places_rounds_half_away_from_zero_and_nulls_invalid_amounts(spark):
    values = [1.005, -1.005, 2.674, 1e-7, math.nan, math.inf, 1e16, None]
    expected = [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("2.67"),
        0,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_column_function(spark, two_places, "double", values) == expected
    assert evaluate_column_function(spark, two_places, "float", [6.705]) == [
        Decimal("6.71")
    ]


@given(TOTALS_AND_COUNTS)
@example([(Decimal("0.01"), 2), (Decimal("-0.01"), 2), (Decimal("5e13"), 10**16 + 1)])
def test_rounded_quotient_is_exact(spark, pairs):
    def reference_quotient(total, count):
        cents = math.floor(abs(Fraction(total) * 100 / count) + Fraction(1, 2))
        return Decimal(cents).scaleb(-2).copy_sign(total)

    actual = evaluate_column_function(
        spark, rounded_quotient, "decimal(28,2); bigint", pairs
    )
    assert actual == [reference_quotient(*pair) for pair in pairs]


def test_rounded_quotient_with_zero_or_negative_divisor(spark):
    pairs = [
        (Decimal(1), Decimal(0)),
        (Decimal(1), Decimal("-0.03")),
        (None, Decimal(2)),
    ]
    actual = evaluate_column_function(
        spark, rounded_quotient, "decimal(18,2); decimal(18,2)", pairs
    )
    assert actual == [None, Decimal("-33.33"), None]


@given(TOTALS_AND_COUNTS)
@example(
    [
        (Decimal("0.01"), 10**17),
        (Decimal("0.01"), 10**17 - 1),
        (Decimal("0.02"), 2 * 10**17),
    ]
)
def test_mean_sort_key_matches_exact_mean_ordering(spark, pairs):
    keys = evaluate_column_function(
        spark, mean_sort_key, "decimal(28,2); bigint", pairs
    )
    means = [Fraction(total) / count for total, count in pairs]
    assert [a < b for a in keys for b in keys] == [a < b for a in means for b in means]
