"""Date and `timestamp_ntz` helpers. All results are independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    dayofmonth,
    lit,
    make_date,
    month,
    to_date,
    to_timestamp_ntz,
    when,
)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(text: Column) -> Column:
    """Parse a valid date in exact yyyy-MM-dd format; return null for anything else."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def day_first_date(text: Column) -> Column:
    """Parse a day-first date such as `31-12-2023`."""
    return to_date(to_timestamp_ntz(text, lit("dd-MM-yyyy")))


def day_first_time(text: Column) -> Column:
    """Parse a day-first timestamp such as `01.01.2021 18-30-00`. The time defaults to midnight."""
    return to_timestamp_ntz(text, lit("dd.MM.yyyy[ HH-mm-ss]"))


def midnight(day: date) -> Column:
    """Return the start of `day` as a timestamp literal that allows predicate pushdown."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def age_in_years(birth: Column, as_of: date) -> Column:
    """Return the age as of a date. A 29 February birthday falls on 1 March in non-leap years."""
    is_before_birthday = (
        month(birth) * 100 + dayofmonth(birth) > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(birth) - is_before_birthday.cast("int")


def anniversary(birth: Column, year: Column) -> Column:
    """Return the birthday in `year`. A 29 February birthday falls on 1 March in non-leap years."""
    return date_add(make_date(year, month(birth), lit(1)), dayofmonth(birth) - 1)


def interval_contains_date(start: Column, end: Column, day: Column) -> Column:
    """Return whether an interval includes `day`, ignoring time of day. A null end is unbounded."""
    return (to_date(start) <= day) & (end.isNull() | (to_date(end) >= day))


def month_bounds(day: date) -> tuple[date, date]:
    """Return the first and last day of the month containing `day`."""
    return day.replace(day=1), day.replace(
        day=calendar.monthrange(day.year, day.month)[1]
    )


def quarter_bounds(day: date) -> tuple[date, date]:
    """Return the start (inclusive) and end (exclusive) of the quarter containing `day`."""
    quarter = (day.month - 1) // 3
    year_offset, next_quarter = divmod(quarter + 1, 4)
    return date(day.year, quarter * 3 + 1, 1), date(
        day.year + year_offset, next_quarter * 3 + 1, 1
    )
