"""Time bucketing that does not depend on the session time zone.

Buckets are aligned on the Unix epoch, so an hour bucket always starts at a
whole UTC hour whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(ts)


def floor_micros(m: Column, step_micros: int) -> Column:
    """Round a microsecond count down to a multiple of ``step_micros``."""
    return m - F.pmod(m, F.lit(int(step_micros)))


def floor_time(ts: Column, seconds: float) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts``."""
    step = int(round(seconds * MICROS_PER_SECOND))
    return F.timestamp_micros(floor_micros(micros(ts), step))


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC."""
    days = F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def from_epoch_millis(ms: Column) -> Column:
    return F.timestamp_millis(ms)
