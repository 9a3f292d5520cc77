"""Date and time bucketing. Timestamps are bucketed in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def month_bucket(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def _floor_micros(instant: Column | str, bucket_micros: int) -> Column:
    micros = F.unix_micros(instant)
    return micros - F.pmod(micros, F.lit(bucket_micros))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_floor_micros(instant, HOUR_MICROS))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (_floor_micros(instant, DAY_MICROS) / DAY_MICROS).cast("int")
    )
