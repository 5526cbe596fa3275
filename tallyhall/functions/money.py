"""Exact arithmetic on monetary amounts. Ties always round away from zero (HALF_UP)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    lit,
    pmod,
    signum,
    try_divide,
    try_mod,
    when,
)

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def two_places(number: Column, kind: str = MONEY_TYPE) -> Column:
    """Round to two decimal places; return null if non-finite or if `overflows_decimal` is true.

    Floats are converted via their string representation, so 1.005 rounds to 1.01.
    """
    return number.cast("string").try_cast(kind)


def overflows_decimal(number: Column, kind: str = MONEY_TYPE) -> Column:
    """Return whether a number is finite but out of range for the decimal type."""
    return (F.abs(number) < math.inf) & two_places(number, kind).isNull()


def round_to_cents(number: Column) -> Column:
    """Round a number of any size to two decimal places as a double; return null if non-finite."""
    return coalesce(
        two_places(number).cast("double"), when(F.abs(number) < math.inf, number)
    )


def sum_money(amount: Column | str) -> Column:
    """Aggregate: return the sum of the non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def unrounded_mean(amount: Column | str) -> Column:
    """Aggregate: return the mean of the non-null amounts as a double, using their exact sum."""
    return F.sum(amount).cast("double") / F.count(amount)


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient rounded to two decimal places, or null if the divisor is 0.

    Decimal division has limited scale, so double rounding could turn 0.00499... into 0.01.
    Integer division in half-cents avoids the intermediate rounding.
    """
    half_cents = F.abs(dividend) * 200 + F.abs(divisor)
    denominator = F.abs(divisor) * 2
    cents = try_divide(half_cents - try_mod(half_cents, denominator), denominator)
    sign = (signum(dividend) * signum(divisor)).cast("decimal(1,0)")
    return (cents / 100 * sign).try_cast(MONEY_TYPE)


def rounded_mean(amount: Column | str) -> Column:
    """Aggregate: return the exact mean of the non-null amounts, rounded to the nearest cent."""
    return rounded_quotient(F.sum(amount), F.count(amount))


def mean_sort_key(total: Column, count: Column) -> Column:
    """Return an exact sort key for `total / count`, or null if the count is 0.

    The key contains the whole cents and 36 fractional digits, computed by long division. This is
    enough to distinguish any two different means of fewer than 10^18 amounts.
    """
    digit_groups, dividend = [], total * 100
    for _ in range(3):
        remainder = pmod(dividend, count)
        digit_groups.append(call_function("div", dividend - remainder, count))
        dividend = remainder.cast("decimal(18,0)") * lit(10**18).cast("decimal(19,0)")
    return when(count > 0, array(*digit_groups))
