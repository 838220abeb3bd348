"""Packing tokenized documents into as few fixed-size sequences as possible."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.words import tokenizer
from hourglass.session import materialize

@dataclass(frozen=True)
class Pace:
    """How the linear program is solved: in so many rounds; with the part of what a length still needs that one
    configuration may cover in a round; with covered lengths losing weight so fast; and with configurations so far
    below the best value."""

    rounds: int
    step: float
    fall: float
    slack: float


#: The first suits most histograms; the second those whose long pieces need particular short ones.
PACES = (Pace(60, 0.25, 0.1, 0.02), Pace(200, 0.1, 1.0, 0.05))
#: Different lengths in the linear program.
CLASSES = 256


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces only where there are more than ``size``.

    Returns ``id_col``, ``piece``, ``start`` (ids before it), ``length`` and ``ids_crc32``.  A NULL
    text counts as empty and is the single id ``end_id``.  The tokenizer file is sent to the
    executors with the job.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name, last = os.path.basename(tokenizer_file), np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(SparkFiles.get(name)).ids
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + last
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append((key, k, at // 4, len(part) // 4, crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, types)], names)

    names = [id_col, "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).mapInArrow(
        cut, f"`{id_col}` long, piece int, start long, length long, ids_crc32 long")


def _priced(lengths: np.ndarray, weights: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack by dynamic programming: the best value within each capacity, and the length added last."""
    best, last = np.zeros(size + 1), np.full(size + 1, -1)
    for room in range(int(lengths[0]), size + 1):
        values = best[room - lengths[:np.searchsorted(lengths, room, "right")]]
        values = values + weights[:len(values)]
        k = int(values.argmax())
        if values[k] > best[room - 1]:
            best[room], last[room] = values[k], k
        else:
            best[room] = best[room - 1]
    return best, last


def fractional(lengths: np.ndarray, need: np.ndarray, size: int, pace: Pace) -> dict[tuple[int, ...], float]:
    """How often to use each configuration (a set of lengths that fit together, as places in ``lengths``).

    The linear program asks for the fewest sequences that cover the count of each length.  Multiplicative weights
    solve it: each round prices configurations by a knapsack over the lengths' weights, uses the best one for
    each length a little, and lowers the weights of the lengths that these cover.  No length is covered beyond its
    count, and one that is covered has no weight left."""
    used: Counter[tuple[int, ...]] = Counter()
    left = need.astype(float)
    for _ in range(pace.rounds):
        weights = lengths / size * np.exp(-pace.fall * (1 - left / need)) * (left > 0.01 * need)
        best, last = _priced(lengths, weights, size)
        values = weights + best[size - lengths]
        for first in np.flatnonzero((weights > 0) & (values >= (1 - pace.slack) * best[size])):
            chosen, room = [int(first)], size - int(lengths[first])
            while room > 0:
                if last[room] < 0:
                    room -= 1
                    continue
                chosen.append(int(last[room]))
                room -= int(lengths[last[room]])
            counts = Counter(chosen)
            step = pace.step * min(left[k] / c for k, c in counts.items())
            used[tuple(sorted(chosen))] += step
            for k, c in counts.items():
                left[k] -= step * c
    return used


def rounded(shares: dict[tuple[int, ...], float]) -> dict[tuple[int, ...], int]:
    """Whole numbers instead of ``shares``, with the same sum.

    Most shares of a small table are far below 1.  So the running total is rounded, not each share: of many
    similar configurations every so many is used once."""
    out, total = {}, 0.5
    for chosen, share in sorted(shares.items()):
        if times := int(total + share) - int(total):
            out[chosen] = times
        total += share
    return out


def plan(histogram: dict[int, int], size: int, pace: Pace = PACES[0]) -> dict[tuple[int, ...], int]:
    """The linear program's configurations, the longest length first, and how often to use each.

    Close lengths count as one, so that the program stays small and each has enough pieces."""
    unit = max(1, size // CLASSES)
    near = Counter()
    for length, count in histogram.items():
        near[max(1, round(length / unit))] += count
    lengths = np.array(sorted(near), np.int64)
    shares = fractional(lengths, np.array([near[n] for n in lengths.tolist()]), size // unit, pace)
    return {tuple(int(lengths[k]) * unit for k in reversed(chosen)): times for chosen, times in rounded(shares).items()}


def configurations(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Ways to fill a sequence, with how often to use each, that place every piece of the histogram."""
    found = (_filled(histogram, size, plan(histogram, size, pace)) for pace in PACES)
    return min(found, key=lambda used: sum(times for _, times in used))


def _filled(histogram: dict[int, int], size: int, plans: dict[tuple[int, ...], int]) -> list[tuple[tuple[int, ...], int]]:
    """Configurations of the pieces at hand that follow the plans of the linear program.

    Each length that a plan names is taken by the longest piece left that is about as long, the last one by the
    longest that fits.  Room that is still free, and the few pieces that the plan leaves over, are filled best fit,
    the longest first.
    """
    lengths = np.array(sorted(histogram), np.int64)
    left = np.array([histogram[n] for n in lengths.tolist()], np.int64)
    out: list[tuple[tuple[int, ...], int]] = []
    margin = size // CLASSES // 2

    def fill(planned: tuple[int, ...], most: int) -> int:
        """Use what comes closest to the planned lengths now, up to ``most`` times; returns how often."""
        room, chosen, spare = size, Counter(), left.copy()

        def add(longest: int, most: int) -> bool:
            nonlocal room
            fits = np.flatnonzero(spare[:np.searchsorted(lengths, min(longest, room), "right")])
            if fits.size:
                k = int(fits[-1])
                times = min(int(spare[k]), room // int(lengths[k]), most)
                chosen[k] += times
                spare[k] -= times
                room -= times * int(lengths[k])
            return fits.size > 0

        for n in planned[:-1]:
            add(n + margin, 1)
        while add(room, size):
            pass
        times = min(most, *(int(left[k]) // c for k, c in chosen.items())) if chosen else 0
        if times:
            out.append((tuple(int(lengths[k]) for k in sorted(chosen.elements(), reverse=True)), times))
            for k, c in chosen.items():
                left[k] -= times * c
        return times

    for planned, times in sorted(plans.items(), reverse=True):
        while times and (done := fill(planned, times)):
            times -= done
    while fill((), int(left.sum())):
        pass
    return out


def pack(pieces: DataFrame, size: int = 4096, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of at most ``size`` tokens.

    Only the histogram of lengths, at most ``size`` numbers, reaches the driver, which chooses the
    configurations.  Each piece then looks up its place by its rank among pieces of its length.
    Ranks are counted within small groups and shifted by the groups' totals, so a length that
    every piece has still spreads over all tasks; there are as many groups as shuffle partitions.  Lengths must lie between 1 and ``size``; a row
    without a length gets no place (NULL).  Repeated rows are packed one by one.
    """
    spark = pieces.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard = F.pmod(F.xxhash64(*[c for c in pieces.columns]), F.lit(groups))
    pieces = materialize(pieces.withColumn("_shard", shard), "pieces")
    counts = pieces.where(F.col(length_col).isNotNull()).groupBy(length_col, "_shard").agg(F.count("*").alias("_n"))
    counts = materialize(counts, "piece-counts")
    histogram = {r[0]: r[1] for r in counts.groupBy(length_col).agg(F.sum("_n")).collect()}
    if any(not 1 <= n <= size for n in histogram):
        raise ValueError(f"lengths must lie between 1 and {size}")

    places: dict[int, list[tuple[int, int, int]]] = {n: [] for n in histogram}
    ranked, sequence = Counter(), 0
    for chosen, times in configurations(histogram, size) if histogram else ():
        offset = 0
        for n in chosen:
            places[n].append((ranked[n], sequence, offset))
            ranked[n] += times
            offset += n
        sequence += times
    shared = spark.sparkContext.broadcast({n: np.array(v, np.int64).T for n, v in places.items()})

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(length)), np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            starts, sequences, offsets = shared.value[n]
            k = np.searchsorted(starts, ranks[rows], "right") - 1
            out[:, rows] = sequences[k] + ranks[rows] - starts[k], offsets[k]
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    before = Window.partitionBy(length_col).orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(length_col, "_shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(length_col, "_shard").orderBy(*[c for c in pieces.columns if c not in (length_col, "_shard")])
    ranked_rows = pieces.where(F.col(length_col).isNotNull()).withColumn("_rank", F.row_number().over(within) - 1)
    placed = ranked_rows.join(counts, [length_col, "_shard"]).withColumn(
        "_place", place(length_col, F.col("_rank") + F.col("_before")))
    columns = [c for c in pieces.columns if c != "_shard"]
    unplaced = pieces.where(F.col(length_col).isNull()).select(
        *columns, F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset"))
    return placed.select(*columns, "_place.sequence_id", "_place.offset").unionByName(unplaced)
