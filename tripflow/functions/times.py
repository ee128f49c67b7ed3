"""UTC date and time arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def truncate_micros_to_timestamp(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp, truncating toward zero to whole seconds."""
    micros = as_column(micros)
    return F.timestamp_micros(micros - micros % 1_000_000)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def period_index(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Floor a timestamp to the start of its fixed-length period."""
    return F.timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def hour_of(timestamp: ColumnOrName) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.pmod(period_index(timestamp, SECONDS_PER_HOUR), 24).cast("int")


def weekday_of(timestamp: ColumnOrName) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(day_of(timestamp))


def day_start(date: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def month_of(date: ColumnOrName) -> Column:
    """Return the month of a date as a yyyyMM integer."""
    return F.year(date) * 100 + F.month(date)


def month_start(month: ColumnOrName) -> Column:
    """Return the first date of a yyyyMM month."""
    return F.make_date(F.floor(as_column(month) / 100), F.pmod(month, 100), F.lit(1))


def month_index(month: ColumnOrName) -> Column:
    """Convert a yyyyMM month to a sequential index, so consecutive months differ by one."""
    return (F.floor(as_column(month) / 100) * 12 + F.pmod(month, 100)).cast("int")
