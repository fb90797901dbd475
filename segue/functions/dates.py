"""Date arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    elapsed = timestamp - F.lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(20,6)") * 1_000_000).cast("long")


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(F.to_date(timestamp), "week")


def month_label(timestamp: Column) -> Column:
    """Format the timestamp's month as ``yyyy-MM``."""
    return F.date_format(F.to_date(timestamp), "yyyy-MM")
