"""Build holiday calendars, including Easter, and use them to explain forecast errors."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    inline,
    lit,
    make_date,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
    year,
)

from marketloom.functions.accuracy import mape, miss_pct
from marketloom.functions.dates import (
    WEEKS_PER_YEAR,
    add_weeks,
    good_friday,
    next_or_same_weekday,
)
from marketloom.functions.numeric import rounded_sort_key
from marketloom.operators.common.joins import union_all
from marketloom.operators.series.additive import forecast_additive
from marketloom.runtime import collect_bounded

EASTER = "Easter"
MAX_CALENDAR_ROWS = 100_000

# US federal holidays as (month, earliest day, weekday). The weekday is None for fixed-date holidays.
PUBLIC_HOLIDAYS = {
    "New Year's Day": (1, 1, None),
    "Martin Luther King Jr. Day": (1, 15, "Monday"),
    "Washington's Birthday": (2, 15, "Monday"),
    "Memorial Day": (5, 25, "Monday"),
    "Juneteenth": (6, 19, None),
    "Independence Day": (7, 4, None),
    "Labor Day": (9, 1, "Monday"),
    "Columbus Day": (10, 8, "Monday"),
    "Veterans Day": (11, 11, None),
    "Thanksgiving": (11, 22, "Thursday"),
    "Christmas Day": (12, 25, None),
}


def listed_holidays(store_weeks: DataFrame) -> DataFrame:
    """Return the distinct (``week_date``, ``event``) pairs reported by any store."""
    return (
        store_weeks.select("week_date", col("holiday").alias("event"))
        .dropna()
        .distinct()
    )


def _calendar_years(series: DataFrame) -> DataFrame:
    """Return one row per ``year``, from the earliest in the data through the year after the latest."""
    years = sequence(
        year(F.min("first_week")),
        year(F.max(add_weeks("first_week", col("weeks") - 1))) + 1,
    )
    return series.agg(years.alias("years")).select(explode("years").alias("year"))


def easter_weeks(series: DataFrame) -> DataFrame:
    """Return the weeks ending on Good Friday for the years the series span and the following year."""
    return _calendar_years(series).select(
        good_friday(col("year")).alias("week_date"), lit(EASTER).alias("event")
    )


def public_holiday_weeks(series: DataFrame) -> DataFrame:
    """Return the public holiday weeks, ending on Friday, for the years the series span and the following year."""

    def build_holiday_week(
        name: str, month: int, day: int, weekday: str | None
    ) -> Column:
        earliest_date = make_date("year", lit(month), lit(day))
        holiday_date = (
            next_or_same_weekday(earliest_date, weekday) if weekday else earliest_date
        )
        return struct(
            next_or_same_weekday(holiday_date, "Friday").alias("week_date"),
            lit(name).alias("event"),
        )

    return _calendar_years(series).select(
        inline(
            array(
                *(
                    build_holiday_week(name, *rule)
                    for name, rule in PUBLIC_HOLIDAYS.items()
                )
            )
        )
    )


def build_event_calendar(holidays: DataFrame, easter_events: DataFrame) -> DataFrame:
    """Return one event per week: the first reported holiday in code-point order, falling back to Easter."""
    weekly_holidays = holidays.groupBy("week_date").agg(F.min("event").alias("listed"))
    return weekly_holidays.join(easter_events, "week_date", "full").select(
        "week_date", coalesce("listed", "event").alias("event")
    )


def collect_event_days(events: DataFrame) -> dict[str, list[int]]:
    """Collect events to the driver as a mapping of name to epoch days, as the additive model expects."""
    event_rows = collect_bounded(
        events.select("event", unix_date("week_date")), MAX_CALENDAR_ROWS, "holidays"
    )
    days_by_event = defaultdict(list)
    for event, day in sorted(event_rows):
        days_by_event[event].append(day)
    return dict(days_by_event)


def explain_forecast_errors(
    forecasts: DataFrame, calendar: DataFrame, top_n: int = 3
) -> DataFrame:
    """Annotate each seasonal naive forecast error with that week's current and prior-year events.

    The calendar has at most one row per week, so it is small enough to broadcast for any number of series.
    """
    shifted_calendar = calendar.select(add_weeks("week_date", WEEKS_PER_YEAR), "event")
    current_event = col("event_now")
    prior_year_event = col("event_before")
    reason = when(current_event.isNotNull(), "event this year").otherwise(
        "copied from last year"
    )
    error_desc_window = Window.partitionBy("store").orderBy(
        rounded_sort_key(F.abs(miss_pct()), 6).desc(), "week_date"
    )
    return (
        forecasts.join(
            broadcast(calendar.toDF("week_date", "event_now")), "week_date", "left"
        )
        .join(
            broadcast(shifted_calendar.toDF("week_date", "event_before")),
            "week_date",
            "left",
        )
        .select(
            "store",
            "week_date",
            "actual",
            "forecast",
            miss_pct().alias("miss_pct"),
            current_event,
            prior_year_event,
            when(~current_event.eqNullSafe(prior_year_event), reason).alias("reason"),
            (
                miss_pct().isNotNull() & (row_number().over(error_desc_window) <= top_n)
            ).alias("is_top"),
        )
    )


def compare_calendars(
    holdouts: DataFrame, holidays: DataFrame, extra_events: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the additive model's MAPE and Easter-week error per series, fold and calendar.

    The base calendar contains only ``holidays``; each other calendar adds one entry of ``extra_events`` to it.
    """
    base_calendar = collect_event_days(holidays)
    calendars = {"holidays": base_calendar}
    for name, events in extra_events.items():
        # Use composite keys to avoid collisions, since a store may use the same event name for another week.
        calendars[name] = base_calendar | {
            (name, event): days for event, days in collect_event_days(events).items()
        }
    is_easter = col("week_date") == good_friday(year("week_date"))
    return (
        union_all(
            forecast_additive(holdouts, calendar)
            .filter("is_test")
            .withColumn("calendar", lit(name))
            for name, calendar in calendars.items()
        )
        .groupBy("store", "fold", "calendar")
        .agg(
            F.min("week_date").alias("test_from"),
            F.max(when(is_easter, col("week_date"))).alias("easter_week"),
            mape().alias("mape"),
            F.max(when(is_easter, miss_pct())).alias("easter_miss_pct"),
        )
    )
