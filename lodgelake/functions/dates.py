"""Date arithmetic in UTC, independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lit,
    lpad,
    timestamp_seconds,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def time_bucket(instant: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(instant) / bucket_seconds)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for midnight UTC on the given date."""
    return lit(datetime.combine(day, time.min, timezone.utc))


def as_utc_instant(wall_clock: Column) -> Column:
    """Interpret a date or a timestamp without time zone as a UTC timestamp."""
    since_epoch = wall_clock.cast("timestamp_ntz") - expr("TIMESTAMP_NTZ '1970-01-01'")
    return timestamp_seconds(since_epoch.cast("decimal(20, 6)"))


def lead_days(
    checkin_col: str = "checkin_date", crawled_col: str = "crawled_date"
) -> Column:
    """Return the lead time in days from crawl to check-in; negative if the check-in date had already passed."""
    return datediff(checkin_col, utc_date(col(crawled_col)))


def month_number(date_col: Column) -> Column:
    """Return the month index counted from the start of year 0, so consecutive months differ by one."""
    return year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a `month_number` index."""
    return add_months(lit(date(2000, 1, 1)), month_index - 2000 * 12)


def quarter_label(month: Column) -> Column:
    """Map months 1-12 to 'Q1'-'Q4'. A null month defaults to 'Q4'."""
    return concat(lit("Q"), coalesce(ceil(month / 3), lit(4)).cast("string"))


def month_quarter_label(month: Column) -> Column:
    """Return a label such as '07_Q3', or null if the month is null."""
    return concat(lpad(month.cast("string"), 2, "0"), lit("_"), quarter_label(month))
