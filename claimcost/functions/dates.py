"""Month arithmetic and age bands as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def lit_date(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def first_of_month(c: Column) -> Column:
    """First day of the month of a date or a zone-less timestamp, as a DATE."""
    return F.trunc(c.cast("date"), "month")


def month_index(c: Column) -> Column:
    """Months since year 0 of a date: equal for dates of one month."""
    return (F.year(c) * 12 + F.month(c) - 1).cast("int")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole months from one first-of-month date to another."""
    return (month_index(later) - month_index(earlier)).cast("int")


def month_sequence(start: Column, stop: Column) -> Column:
    """Array of first-of-month dates from ``start`` to ``stop`` inclusive."""
    return F.sequence(start, stop, F.expr("INTERVAL 1 MONTH"))


def age_years(birth_date: Column, as_of: dt.date) -> Column:
    """Whole 365-day years from birth to ``as_of`` (negative after it)."""
    return F.floor(F.datediff(lit_date(as_of), birth_date) / F.lit(365)).cast("int")


def age_band(birth_date: Column, as_of: dt.date, bounds=(18, 48)) -> Column:
    """0 under ``bounds[0]``, 1 up to ``bounds[1]`` inclusive, 2 above; NULL without a birth date."""
    years = age_years(birth_date, as_of)
    low, high = bounds
    return (F.when(years < low, 0)
            .when(years.between(low, high), 1)
            .when(years > high, 2)).cast("int")


def add_months_col(c: Column, months: int) -> Column:
    return F.add_months(c, months)
