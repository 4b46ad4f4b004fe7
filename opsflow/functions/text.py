"""Text helpers: readable durations, white-space fields, base64 lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsflow.functions.time import col


def readable_duration(seconds: Column | str) -> Column:
    """Seconds as ``H:MM:SS``, preceded by ``'1 day, '`` or ``'D days, '`` when a day or more.

    1801 gives ``0:30:01`` and 86405 gives ``1 day, 0:00:05``; hours are not padded.
    """
    s = col(seconds).cast("long")
    days = F.floor(s / F.lit(86400)).cast("long")
    rest = s - days * F.lit(86400)
    hours = F.floor(rest / F.lit(3600)).cast("long")
    minutes = F.floor((rest % F.lit(3600)) / F.lit(60)).cast("long")
    secs = rest % F.lit(60)
    clock = F.format_string("%d:%02d:%02d", hours, minutes, secs)
    prefix = (
        F.when(days == 0, F.lit(""))
        .when(days == 1, F.lit("1 day, "))
        .otherwise(F.format_string("%d days, ", days))
    )
    return F.concat(prefix, clock)


def whitespace_fields(line: Column | str) -> Column:
    """Split a line on runs of white space, ignoring leading and trailing blanks (like ``str.split()``)."""
    return F.regexp_extract_all(col(line), F.lit(r"(\S+)"), 1)


def decoded_line(line: Column | str, encoding: Column | str) -> Column:
    """The text of a command-output line: base64-decoded when ``encoding`` is ``'base64'``,
    null if that is no UTF-8."""
    line, encoding = col(line), col(encoding)
    decoded = F.try_to_binary(line, F.lit("base64"))
    return F.when(encoding == F.lit("base64"), F.try_validate_utf8(decoded.cast("string"))).otherwise(line)
