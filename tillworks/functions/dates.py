"""Date part and interval expressions for local timestamps. All are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    element_at,
    expr,
    extract,
    floor,
    lit,
    month,
    monthname,
    weekday,
    weekofyear,
    when,
    year,
)

from tillworks.functions.numbers import ColumnOrName, as_column

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Time-of-day buckets; the start hour is inclusive and the end hour is exclusive.
TIMES_OF_DAY = (
    "Morning (6-12)",
    "Afternoon (12-17)",
    "Evening (17-21)",
    "Night/Early (21-6)",
)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Convert a local datetime to a ``timestamp_ntz`` literal, without time zone conversion."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return expr(f"INTERVAL {num_days:d} DAYS")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count full 24-hour periods between timestamps: 20 days 23 hours gives 20, whereas ``datediff`` may give 21."""
    return extract(lit("DAY"), as_column(end) - as_column(start))


def day_of_week(date: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def day_name(day_number: ColumnOrName) -> Column:
    """Return the English name for a ``day_of_week`` number."""
    return element_at(lit(list(DAY_NAMES)), as_column(day_number))


def time_of_day_number(hour: ColumnOrName) -> Column:
    """Return the 1-based index of an hour's bucket in ``TIMES_OF_DAY``."""
    hour = as_column(hour)
    return (
        when(hour < 6, 4)
        .when(hour < 12, 1)
        .when(hour < 17, 2)
        .when(hour < 21, 3)
        .otherwise(4)
    )


def time_of_day(hour: ColumnOrName) -> Column:
    """Return the time-of-day label for an hour."""
    return element_at(lit(list(TIMES_OF_DAY)), time_of_day_number(hour))


def iso_year(date: ColumnOrName) -> Column:
    """Return the ISO 8601 week-numbering year, e.g. 2022 for 1 January 2023."""
    return extract(lit("YEAROFWEEK"), as_column(date))


def iso_week(date: ColumnOrName) -> Column:
    """Return the ISO 8601 week number. Weeks start on Monday."""
    return weekofyear(date)


def month_abbreviation(date: ColumnOrName) -> Column:
    """Return the abbreviated month name, 'Jan' to 'Dec'."""
    return monthname(date)


def four_week_period(week: ColumnOrName) -> Column:
    """Map a week number to its 1-based four-week period; week 53 is period 14."""
    return floor((as_column(week) - 1) / 4) + 1


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential month index in which consecutive months differ by 1, even across year boundaries."""
    return year(date) * 12 + month(date)
