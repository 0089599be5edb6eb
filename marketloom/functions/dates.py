"""Date arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_sub,
    datediff,
    floor,
    lit,
    make_date,
    next_day,
)

WEEKS_PER_YEAR = 52
DAYS_PER_YEAR = 365.25


def add_weeks(date: Column | str, weeks: Column | int) -> Column:
    return date_add(date, (lit(7) * weeks).cast("int"))


def weeks_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of weeks from ``start`` to ``end``, rounded down."""
    return floor(datediff(end, start) / 7).cast("int")


def next_or_same_weekday(date: Column, weekday: str) -> Column:
    """Return the first date on or after ``date`` that falls on ``weekday``."""
    return next_day(date_sub(date, 1), weekday)


def good_friday(year: Column) -> Column:
    """Return Good Friday of a Gregorian year: two days before the first Sunday after the paschal full moon."""
    metonic_year = year % 19
    century = floor(year / 100)
    century_correction = century - floor(century / 4) - floor((8 * century + 13) / 25)
    moon_offset = (19 * metonic_year + 15 + century_correction) % 30
    needs_adjustment = (moon_offset == 29) | ((moon_offset == 28) & (metonic_year > 10))
    equinox = make_date(year, lit(3), lit(21))
    full_moon = date_add(
        equinox, (moon_offset - needs_adjustment.cast("int")).cast("int")
    )
    return date_sub(next_day(full_moon, "Sunday"), 2)
