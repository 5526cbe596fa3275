"""Tests for date and timestamp_ntz functions."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from tallyhall.functions import dates
from tests.support import evaluate_column_function


def test_strict_date_accepts_only_valid_iso_dates(spark):
    assert evaluate_column_function(
        spark, dates.strict_date, "string", ["2020-02-29"]
    ) == [date(2020, 2, 29)]
    invalid = [
        "2021-02-29",
        "2021-1-05",
        " 2021-01-05",
        "2021-01-05\n",
        "05.01.2021",
        "0000-01-01",
    ]
    invalid += ["2021-01-05T00:00", "2021", "", None, "２０２１-01-05"]
    assert evaluate_column_function(spark, dates.strict_date, "string", invalid) == [
        None
    ] * len(invalid)


def test_parses_day_first_formats(spark):
    assert evaluate_column_function(
        spark, dates.day_first_date, "string", ["01-12-2023"]
    ) == [date(2023, 12, 1)]
    timestamps = evaluate_column_function(
        spark, dates.day_first_time, "string", ["01.02.2021 18-30-05", "05.09.2021"]
    )
    assert timestamps == [datetime(2021, 2, 1, 18, 30, 5), datetime(2021, 9, 5)]


@pytest.mark.parametrize(
    ("on", "age"), [(date(2021, 2, 28), 20), (date(2021, 3, 1), 21)]
)
def test_age_increments_on_march_first_for_leap_day_birth(spark, on, age):
    birth_dates = [date(2000, 2, 29), None]
    assert evaluate_column_function(
        spark, lambda b: dates.age_in_years(b, on), "date", birth_dates
    ) == [age, None]


def test_leap_day_anniversary(spark):
    cases = [(date(2000, 2, 29), 2023), (date(2000, 2, 29), 2024)]
    actual = evaluate_column_function(spark, dates.anniversary, "date; int", cases)
    assert actual == [date(2023, 3, 1), date(2024, 2, 29)]


def test_interval_contains_date_ignores_time_of_day(spark):
    def contains_date(start, end):
        return dates.interval_contains_date(start, end, lit(date(2021, 5, 2)))

    late = datetime(2021, 5, 2, 23)
    early = datetime(2021, 5, 2, 1)
    intervals = [
        (late, early),
        (late, None),
        (datetime(2021, 5, 3), None),
        (None, None),
    ]
    actual = evaluate_column_function(
        spark, contains_date, "timestamp_ntz; timestamp_ntz", intervals
    )
    assert actual == [True, True, False, None]


def test_month_and_quarter_bounds():
    assert dates.month_bounds(date(2024, 2, 10)) == (
        date(2024, 2, 1),
        date(2024, 2, 29),
    )
    assert dates.quarter_bounds(date(2021, 12, 31)) == (
        date(2021, 10, 1),
        date(2022, 1, 1),
    )
    assert dates.quarter_bounds(date(2021, 4, 1)) == (
        date(2021, 4, 1),
        date(2021, 7, 1),
    )
