"""Zone-free arithmetic on zone-less timestamps (``timestamp_ntz``) and exact instant helpers.

Spark's ``date_trunc`` and casts between ``timestamp_ntz`` and ``timestamp`` go through the session time zone.
These helpers never do, so results do not depend on how the session is configured.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col(c: Column | str) -> Column:
    """Accept a column or a column name."""
    return F.col(c) if isinstance(c, str) else c


def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal from ``'YYYY-MM-DD HH:MM:SS[.ffffff]'``."""
    return F.lit(_dt.datetime.fromisoformat(text)).cast("timestamp_ntz")


def utc_instant(text: str) -> Column:
    """A ``timestamp`` (instant) literal for a UTC wall time, independent of the session zone."""
    moment = _dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc)
    micros = int(moment.timestamp()) * MICROS_PER_SECOND + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def seconds_of_minute(ts: Column | str) -> Column:
    """Seconds within the minute including the fraction, as ``decimal(8,6)``."""
    ts = col(ts)
    return F.date_part(F.lit("SECOND"), ts)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp, read as a wall time."""
    ts = col(ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(MICROS_PER_DAY)
        + F.hour(ts).cast("long") * F.lit(3_600 * MICROS_PER_SECOND)
        + F.minute(ts).cast("long") * F.lit(60 * MICROS_PER_SECOND)
        + (seconds_of_minute(ts) * F.lit(MICROS_PER_SECOND)).cast("long")
    )


def floor_minutes(ts: Column | str, minutes: int) -> Column:
    """Round a zone-less timestamp down to the grid of ``minutes`` (a divisor of 60 or a multiple of 60 up to a day)."""
    ts = col(ts)
    if minutes <= 60:
        drop_minutes = F.minute(ts) % F.lit(minutes)
        return ts - F.make_dt_interval(F.lit(0), F.lit(0), drop_minutes, seconds_of_minute(ts))
    hours = minutes // 60
    drop_hours = F.hour(ts) % F.lit(hours)
    return ts - F.make_dt_interval(F.lit(0), drop_hours, F.minute(ts), seconds_of_minute(ts))


def floor_hour(ts: Column | str) -> Column:
    ts = col(ts)
    return floor_minutes(ts, 60)


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of an instant, independent of the session zone."""
    ts = col(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def ntz_from_epoch_micros(micros: Column | str) -> Column:
    """The zone-less wall time that lies ``micros`` after 1970-01-01 00:00:00 (inverse of :func:`epoch_micros`)."""
    micros = col(micros)
    day = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    within = micros - day.cast("long") * F.lit(MICROS_PER_DAY)
    return F.to_timestamp_ntz(F.date_from_unix_date(day)) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (within.cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    )


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional seconds from ``earlier`` to ``later``, both zone-less."""
    later = col(later)
    earlier = col(earlier)
    return (epoch_micros(later) - epoch_micros(earlier)).cast("double") / F.lit(float(MICROS_PER_SECOND))
