"""Date arithmetic that is independent of the system clock and the session time zone."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    expr,
    floor,
    lit,
    months_between,
    pmod,
    sequence,
    timestamp_micros,
    trunc,
    unix_micros,
)

from starmart.functions.columns import ColumnLike

MICROS_PER_HOUR = 3_600_000_000


def month_start(date_col: ColumnLike) -> Column:
    return trunc(date_col, "month")


def month_index(date_col: ColumnLike) -> Column:
    """Return a sequential month index, where consecutive calendar months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def calendar_months_between(start_date: ColumnLike, end_date: ColumnLike) -> Column:
    """Count the month boundaries between two dates: 31 January to 1 February is one month."""
    return month_index(end_date) - month_index(start_date)


def explode_months(start_month: ColumnLike, end_month: ColumnLike) -> Column:
    """Generate one row per month start from `start_month` to `end_month`, inclusive."""
    return explode(sequence(start_month, end_month, expr("interval 1 month")))


def age_on(today: date, birthdate: ColumnLike) -> Column:
    """Return the age in completed years. In non-leap years, a leap-day birthday falls on 28 February."""
    return floor(months_between(lit(today), birthdate) / 12).cast("int")


def utc_hour_start(timestamp_col: ColumnLike) -> Column:
    micros = unix_micros(timestamp_col)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))


def utc_day_end(day: date) -> Column:
    """Return the exclusive end timestamp of `day`, which is the start of the next day in UTC."""
    return timestamp_micros(
        lit(((day - date(1970, 1, 1)).days + 1) * 24 * MICROS_PER_HOUR)
    )


def month_end(base_date: date, month_offset: int = 0) -> date:
    """Return the last day of the month that is `month_offset` months after `base_date`."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + month_offset, 12)
    return date(year, month + 1, monthrange(year, month + 1)[1])


def add_months(base_date: date, months: int) -> date:
    """Add `months` to a date, clamping to the last day of the target month."""
    target_month_end = month_end(base_date, months)
    return target_month_end.replace(day=min(base_date.day, target_month_end.day))
