"""Wall-clock date and duration expressions, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    make_dt_interval,
    month,
    pmod,
    to_date,
    trunc,
    year,
)

from marketloom.functions.numbers import integer_divide

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(to_date(timestamp), "week")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate to the hour. `date_trunc` would shift hours that fall in a daylight saving gap."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a Python date (at midnight) or datetime to a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months between two dates; 31 December to 1 January counts as one."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18,6)") * SECOND).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(timestamp_ntz_literal(date(1970, 1, 1)), timestamp)


def time_bucket(timestamp: Column, width_micros: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned time bucket containing `timestamp`."""
    micros = epoch_micros(timestamp)
    return integer_divide(micros - pmod(micros, lit(width_micros)), width_micros)
