"""Local timestamps and durations. Nothing here depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OFFICE_TIMEZONE = "Europe/Warsaw"


def utc_to_local_time(utc_timestamp: Column, timezone: str = OFFICE_TIMEZONE) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to local time in ``timezone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc_timestamp)


def instant_to_local_time(instant: Column, timezone: str = OFFICE_TIMEZONE) -> Column:
    """Convert an instant, such as ``current_timestamp()``, to ``timestamp_ntz`` in ``timezone``."""
    since_epoch = F.unix_micros(instant) * F.expr("INTERVAL 1 MICROSECOND")
    return utc_to_local_time(
        F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch, timezone
    )


def whole_seconds(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch seconds, dropping the fractional part."""
    days = F.unix_date(moment.cast("date")).cast("long")
    return ((days * 24 + F.hour(moment)) * 60 + F.minute(moment)) * 60 + F.second(
        moment
    )


def elapsed_hms(seconds: Column) -> Column:
    """Format a duration as ``H:MM:SS``, with unbounded hours; null if it is null or negative."""
    hours = F.floor(seconds / 3600)
    minutes = F.floor(seconds / 60) % 60
    return F.when(
        seconds >= 0, F.format_string("%d:%02d:%02d", hours, minutes, seconds % 60)
    )


def format_backup_prefix(moment: Column) -> Column:
    """Format a timestamp as the ``yyMMdd_HHmm_`` prefix of a backup file name."""
    date_part = F.date_format(moment.cast("date"), "yyMMdd")
    return F.concat(
        date_part, F.format_string("_%02d%02d_", F.hour(moment), F.minute(moment))
    )
