"""Time-range scans: inclusive ranges and relative report periods."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_COLUMNS = ("item_name", "unit_price", "quantity", "observed_at")

_PERIOD = re.compile(r"^\s*(\d+)\s*([dwm])\s*$")
# Days per unit of a relative period: day, week, 30-day month.
PERIOD_DAYS = {"d": 1, "w": 7, "m": 30}


def _as_ts(value) -> dt.datetime | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def scan_range(df: DataFrame, start, end, columns: Sequence[str] = DEFAULT_COLUMNS, ts: str = "observed_at") -> DataFrame:
    """Rows with ``start <= ts <= end`` and exactly ``columns``; the filter and projection
    reach the Parquet scan.  A missing or reversed range is an error."""
    lo, hi = _as_ts(start), _as_ts(end)
    if lo is None or hi is None:
        raise ValueError("scan_range needs both a start and an end")
    if lo > hi:
        raise ValueError(f"scan_range got a reversed range: {lo} > {hi}")
    cond = F.col(ts).between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz"))
    return df.where(cond).select(*columns)


def period_bounds(period: str, as_of, anchor_hour: int | None = 21) -> tuple[dt.datetime, dt.datetime]:
    """(start, end) of the last N days / weeks / 30-day months before ``as_of``.

    With an anchor hour, the end is the latest such hour at or before ``as_of``."""
    m = _PERIOD.match(period or "")
    if not m:
        raise ValueError(f"unparseable period: {period!r}")
    end = _as_ts(as_of)
    if anchor_hour is not None:
        anchored = end.replace(hour=anchor_hour, minute=0, second=0, microsecond=0)
        end = anchored if anchored <= end else anchored - dt.timedelta(days=1)
    start = end - dt.timedelta(days=int(m.group(1)) * PERIOD_DAYS[m.group(2)])
    return start, end


def relative_period(df: DataFrame, period: str, as_of, anchor_hour: int | None = 21,
                    columns: Sequence[str] = DEFAULT_COLUMNS, ts: str = "observed_at") -> DataFrame:
    """Rows of a relative report period, both ends inclusive."""
    start, end = period_bounds(period, as_of, anchor_hour)
    return scan_range(df, start, end, columns, ts)
