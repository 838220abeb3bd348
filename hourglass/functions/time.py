"""Time helpers on wall-clock (``timestamp_ntz``) columns.

All of them are built from field extraction and ``make_timestamp_ntz``, so they give the same
answer whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_hour(ts: Column | str) -> Column:
    """Wall-clock timestamp floored to the hour."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def floor_minutes(ts: Column | str, minutes: int) -> Column:
    """Wall-clock timestamp floored to a whole number of minutes within the hour (e.g. 10, 15)."""
    t = _col(ts)
    mins = F.floor(F.minute(t) / minutes) * minutes
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), mins.cast("int"), F.lit(0))


def day_start(ts: Column | str) -> Column:
    """Midnight of the timestamp's date, as ``timestamp_ntz``."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def seconds(n: Column | float | int) -> Column:
    """A day-time interval of ``n`` seconds (fractions kept to the microsecond)."""
    n = n if isinstance(n, Column) else F.lit(n)
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), n)


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed seconds from ``start`` to ``end`` (truncated)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def to_local(iso_text: Column | str, tz: Column | str, spark: SparkSession) -> Column:
    """ISO-8601 text with an offset or ``Z`` to the wall clock of zone ``tz``; NULL when unparseable.

    The text is parsed to an instant; casting that instant to ``timestamp_ntz`` uses the session
    zone, which is therefore named as the source zone of the conversion.
    """
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    instant = _col(iso_text).try_cast("timestamp")
    return F.convert_timezone(F.lit(session_tz), _col(tz), instant.cast("timestamp_ntz"))


def ts_text(ts: Column | str, micros: bool = False) -> Column:
    """Stable text form of a wall-clock timestamp, used inside hashed keys."""
    fmt = "yyyy-MM-dd HH:mm:ss.SSSSSS" if micros else "yyyy-MM-dd HH:mm:ss"
    return F.date_format(_col(ts), fmt)


def day_part(ts: Column | str) -> Column:
    """Report slot of a run time: before 12 is morning, before 18 noon, else night."""
    h = F.hour(_col(ts))
    return F.when(h < 12, "morning").when(h < 18, "noon").otherwise("night")


def analysed_date(ts: Column | str) -> Column:
    """Date a report run analyses: the morning run looks back at the previous date."""
    t = _col(ts)
    return F.when(F.hour(t) < 12, F.date_sub(F.to_date(t), 1)).otherwise(F.to_date(t))
