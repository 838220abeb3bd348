"""Interval operators: best-row de-duplication, overlap trimming, binned interval joins,
slot explosion, sessionization and gap detection.

Intervals are half-open ``[start, end)`` wall-clock ranges.  Operators that need "everything
earlier for this key" (running maxima, next sample) work per (key, day) and carry a one-row
summary of the other days through a small daily table, so one prolific key is spread over
many tasks instead of a single sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.time import floor_hour


def one_micro() -> Column:
    """A one-microsecond interval (the end of a half-open range is exclusive)."""
    return F.expr("INTERVAL 0.000001 SECOND")


def dedupe_best(df: DataFrame, key: Sequence[Column | str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order``."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def trim_overlaps(
    df: DataFrame,
    keys: Sequence[str],
    start: str = "start_ts",
    end: str = "end_ts",
    tiebreak: Sequence[Column] = (),
    prior: DataFrame | None = None,
    daily: DataFrame | None = None,
) -> DataFrame:
    """Make each key's intervals disjoint.

    Ordered by start, then end descending, a row's start moves up to the latest end among the
    earlier rows; rows left empty (start >= end) are dropped.  The running maximum is computed
    per (key, start date) and combined with the maximum end of all earlier dates, taken from a
    per-day summary, so the sort never spans a key's whole history.

    ``daily`` is that summary (``keys``, ``_day``, ``_day_max``), for a caller who gets it from rows that are cheaper
    to read than ``df``; ``df`` then has its start date in ``_day``.
    """
    keys = list(keys)
    if daily is None:
        df = df.withColumn("_day", F.to_date(F.col(start)))
        daily = df.groupBy(*keys, "_day").agg(F.max(end).alias("_day_max"))
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = daily.select(*keys, "_day", F.max("_day_max").over(before).alias("_carry"))
    df = df.join(carry, [*keys, "_day"], "left")
    if prior is not None:
        df = df.join(prior.select(*keys, "_prior_end"), keys, "left").withColumn(
            "_carry", F.greatest("_carry", "_prior_end")
        ).drop("_prior_end")
    w = (
        Window.partitionBy(*keys, "_day")
        .orderBy(F.col(start).asc(), F.col(end).desc(), *tiebreak)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_end = F.greatest(F.col("_carry"), F.max(end).over(w))
    df = df.withColumn(start, F.greatest(F.col(start), prev_end))
    return df.where(F.col(start) < F.col(end)).drop("_day", "_carry")


def hour_bins(start: Column, end: Column) -> Column:
    """Hour bins an interval touches: from ``floor(start)`` to ``floor(end - 1 µs)``."""
    return F.sequence(floor_hour(start), floor_hour(end - one_micro()), F.expr("INTERVAL 1 HOUR"))


def interval_intersect(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_cols: Sequence[str] = (),
) -> DataFrame:
    """Pairs of strictly overlapping intervals (same ``keys``) with their intersection.

    Both sides are exploded into the hour bins they touch and joined on (keys, bin); a pair is
    kept only in the bin holding the later start, so no pair appears twice.  Returns the left
    columns with ``start_ts``/``end_ts`` replaced by the intersection, plus ``right_cols``.
    Inputs need non-empty intervals in ``start_ts``/``end_ts``.
    """
    keys = list(keys)
    l = left.withColumn("_bin", F.explode(hour_bins(F.col("start_ts"), F.col("end_ts")))).alias("l")
    r = right.select(*keys, "start_ts", "end_ts", *right_cols)
    r = r.withColumn("_bin", F.explode(hour_bins(F.col("start_ts"), F.col("end_ts")))).alias("r")
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys] + [
        F.col("l._bin") == F.col("r._bin"),
        F.col("l.start_ts") < F.col("r.end_ts"),
        F.col("l.end_ts") > F.col("r.start_ts"),
        floor_hour(F.greatest(F.col("l.start_ts"), F.col("r.start_ts"))) == F.col("l._bin"),
    ]
    joined = l.join(r, cond)
    out_cols = []
    for c in left.columns:
        if c == "start_ts":
            out_cols.append(F.greatest(F.col("l.start_ts"), F.col("r.start_ts")).alias("start_ts"))
        elif c == "end_ts":
            out_cols.append(F.least(F.col("l.end_ts"), F.col("r.end_ts")).alias("end_ts"))
        else:
            out_cols.append(F.col(f"l.{c}"))
    out_cols += [F.col(f"r.{c}") for c in right_cols]
    return joined.select(*out_cols)


def interval_split(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_cols: Sequence[str],
) -> DataFrame:
    """Left intervals cut into their intersections with right ones, as :func:`interval_intersect` gives them, each
    distinct one once.  An interval that meets none stays whole, with NULL in ``right_cols``.

    An interval within one hour bin is settled in that bin, where all right ones that it can meet are.  Only those that
    reach into more bins, which are few where events are short, are looked up again by ``left_id``.
    """
    keys = list(keys)
    first, last = floor_hour("start_ts"), floor_hour(F.col("end_ts") - one_micro())
    short = left.where(first == last).withColumn("_bin", first).alias("l")
    r = right.select(*keys, "start_ts", "end_ts", *right_cols)
    r = r.withColumn("_bin", F.explode(hour_bins(F.col("start_ts"), F.col("end_ts")))).alias("r")
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in [*keys, "_bin"]] + [
        F.col("l.start_ts") < F.col("r.end_ts"), F.col("l.end_ts") > F.col("r.start_ts")]
    cut = {"start_ts": F.greatest("l.start_ts", "r.start_ts").alias("start_ts"), "end_ts": F.least("l.end_ts", "r.end_ts").alias("end_ts")}
    pieces = short.join(r, cond, "left").select(
        "l._bin", *(cut.get(c, F.col(f"l.{c}")) for c in left.columns), *(F.col(f"r.{c}") for c in right_cols))
    same = [*keys, left_id, "start_ts", "end_ts", *right_cols]
    pieces = pieces.dropDuplicates(["_bin", *same]).drop("_bin")
    long = left.where(first < last)
    crossing = interval_intersect(long, right, keys, left_id, right_cols)
    whole = long.join(crossing.select(*keys, left_id).distinct(), [*keys, left_id], "left_anti")
    return pieces.unionByName(crossing.dropDuplicates(same)).unionByName(whole, allowMissingColumns=True)


def slot_overlaps(events: DataFrame, minutes: int = 15) -> DataFrame:
    """Explode each event into the fixed slots it touches with whole seconds of overlap.

    A range join between slots and events becomes a generator: no join, no quadratic pairs.
    Keeps overlaps above 0 seconds.
    """
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    mins = F.floor(F.minute("start_ts") / minutes) * minutes
    first = F.make_timestamp_ntz(
        F.year("start_ts"), F.month("start_ts"), F.dayofmonth("start_ts"), F.hour("start_ts"), mins.cast("int"), F.lit(0)
    )
    last_src = F.col("end_ts") - one_micro()
    last_mins = F.floor(F.minute(last_src) / minutes) * minutes
    last = F.make_timestamp_ntz(
        F.year(last_src), F.month(last_src), F.dayofmonth(last_src), F.hour(last_src), last_mins.cast("int"), F.lit(0)
    )
    df = events.where(F.col("start_ts") < F.col("end_ts")).withColumn("time_slot", F.explode(F.sequence(first, last, step)))
    slot_end = F.col("time_slot") + step
    overlap = F.timestamp_diff(
        "SECOND", F.greatest(F.col("start_ts"), F.col("time_slot")), F.least(F.col("end_ts"), slot_end)
    )
    return df.withColumn("overlap_sec", overlap).where(F.col("overlap_sec") > 0)


def sessionize(df: DataFrame, keys: Sequence[str], gap_sec: int = 3000) -> DataFrame:
    """Number sessions per key: a session starts when start minus the previous row's end
    exceeds ``gap_sec`` (ordered by start, then end)."""
    w = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    prev_end = F.lag("end_ts").over(w)
    gap = F.timestamp_diff("MICROSECOND", prev_end, F.col("start_ts"))
    new = F.when(prev_end.isNull() | (gap > gap_sec * 1_000_000), 1).otherwise(0)
    return df.withColumn("_new", new).withColumn(
        "session_id", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("_new")


def next_sample(df: DataFrame, keys: Sequence[str], ts: str = "ts") -> DataFrame:
    """Add ``next_ts``: the key's next sample time (across days), NULL after the last.

    Inside a day it is ``lead``; the last sample of a day takes the first sample of the next
    day that has samples, from a per-day summary table.
    """
    keys = list(keys)
    # Dealt out once for both the summary and the samples.
    df = df.withColumn("_day", F.to_date(ts)).repartition(*keys, "_day")
    daily = df.groupBy(*keys, "_day").agg(F.min(ts).alias("_first"))
    nxt = daily.select(
        *keys, "_day", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_day")).alias("_next_day_first")
    )
    w = Window.partitionBy(*keys, "_day").orderBy(ts)
    return (
        df.join(nxt, [*keys, "_day"], "left")
        .withColumn("next_ts", F.coalesce(F.lead(ts).over(w), F.col("_next_day_first")))
        .drop("_day", "_next_day_first")
    )
