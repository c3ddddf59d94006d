"""Date and time functions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def year_month(date: ColumnOrName) -> Column:
    """Return the year and month of a date as a YYYYMM integer."""
    return F.year(date) * 100 + F.month(date)


def month_start(date: ColumnOrName) -> Column:
    return F.trunc(date, "month")


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    return F.timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
