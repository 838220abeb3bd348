"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hourglass.llm.graph import connected
from hourglass.session import materialize

BITS = 64
#: Fingerprint variants that a task holds at a time (8 bytes each, and as much again to sort them).
VARIANTS_AT_ONCE = 4_000_000
#: Fingerprints for each bucket on average; how many times as full a bucket is split; by how many further bits.
AVERAGE, FULL, FURTHER = 2_000, 4, 12


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles.

    Words are what stands between ASCII white space, with A-Z in lower case.  A bit is set when it
    is set in more than half of the shingles' XXH64 values (seed 42), repeats included.  A text
    with fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    ends = starts[min(shingle_words, len(words)):]
    ones, block = np.zeros(BITS, np.int64), 1 << 16
    for at in range(0, len(ends), block):
        hashes = [xxh64_intdigest(joined[s:e - 1], 42) for s, e in zip(starts[at:at + block], ends[at:at + block])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """Each row's id as ``id`` and its text's fingerprint as a signed long, ``print``."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(F.col(id_col).alias("id"), simhash(text).alias("print"))


def _variants(prints: np.ndarray, left: np.ndarray, free: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (variant, row of its fingerprint): every change of up to ``left`` of the lowest ``free`` bits.

    Where a block would be too large, its variants are told apart by the next bit: a fingerprint
    with the other value there has one change less to make below it.
    """
    sizes = np.array([sum(math.comb(free, k) for k in range(r + 1)) for r in range(int(left.max(initial=0)) + 1)])
    if free and sizes[left].sum() > VARIANTS_AT_ONCE:
        bit = np.uint64(1 << (free - 1))
        for want in (np.uint64(0), bit):
            rest = left - ((prints & bit) != want)
            rows = np.flatnonzero(rest >= 0)
            for found, at in _variants(prints[rows], rest[rows], free - 1):
                yield found, rows[at]
        return
    low = np.uint64((1 << free) - 1)
    found, at = [], []
    for radius in np.unique(left):
        masks = [sum(1 << b for b in c) for k in range(radius + 1) for c in combinations(range(free), k)]
        rows = np.flatnonzero(left == radius)
        found.append(((prints[rows] & low)[:, None] ^ np.array(masks, np.uint64)).ravel())
        at.append(np.repeat(rows, len(masks)))
    if found:
        yield np.concatenate(found), np.concatenate(at)


def _lowest(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` after rows ``a`` and ``b`` were joined: for each row the lowest row that it is joined with."""
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for rows in (a, b, label[a], label[b]):
            np.minimum.at(new, rows, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _collide(prints: np.ndarray, left: np.ndarray, free: int, max_bits: int) -> np.ndarray:
    """For each fingerprint of a bucket, the first row that shared variants connect it with."""
    label = np.arange(len(prints))
    for found, at in _variants(prints, left, free):
        ordered = np.sort(found)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(shared):
            continue
        hit = shared[np.minimum(np.searchsorted(shared, found), len(shared) - 1)] == found
        found, at = found[hit], at[hit]
        order = np.lexsort((at, found))
        found, at = found[order], at[order]
        first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
        head = np.repeat(at[first], np.diff(np.r_[first, len(found)]))
        near = (np.bitwise_count(prints[at] ^ prints[head]) <= max_bits) & (at != head)
        if near.any():
            label = _lowest(label, *np.unique(np.stack([at[near], head[near]]), axis=1))
    return label


def _dealt(rows: DataFrame, lead: int, further: int, radius: int) -> DataFrame:
    """``rows`` (print, first, bucket, left) in the smaller buckets that ``further`` bits of their variants name.

    ``bucket`` has the first ``lead`` bits of a variant, ``left`` the number of changes that are still allowed."""
    masks = [(sum(1 << b for b in c), k) for k in range(radius + 1) for c in combinations(range(further), k)]
    changes = F.explode(F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.lit(k).alias("bits")) for m, k in masks))).alias("change")
    bits = F.shiftrightunsigned("print", BITS - lead - further).bitwiseAND(F.lit((1 << further) - 1))
    bucket = F.shiftleft("bucket", further).bitwiseOR(bits.bitwiseXOR(F.col("change.mask")))
    return rows.select("*", changes).where(F.col("change.bits") <= F.col("left")).select(
        "print", "first", bucket.alias("bucket"), (F.col("left") - F.col("change.bits")).alias("left"))


def _linked(rows: DataFrame, free: int, max_bits: int) -> DataFrame:
    """Links (a, b) between the ids of fingerprints with a common variant; the last ``free`` bits are tried in each bucket."""
    def link(table: pa.Table) -> pa.Table:
        ids, values, left = (table[c].to_numpy() for c in ("first", "print", "left"))
        order = np.argsort(ids, kind="stable")
        ids, values, left = ids[order], values[order].view(np.uint64), left[order].astype(np.int64)
        label = _collide(values, left, free, max_bits)
        moved = label != np.arange(len(label))
        return pa.table({"a": ids[moved], "b": ids[label[moved]]})

    return rows.groupBy("bucket").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Groups of documents that chains of similar fingerprints connect.

    Two fingerprints are linked when they differ in at most ``max_bits`` bits (an even number).
    Then some value lies within half that distance of both, so each distinct fingerprint stands
    for all its variants within that half, and those with a variant in common are linked.  Any two
    that share one are close enough, so linking each to the first of them loses no connection and
    no group is expanded into pairs.

    Variants are not shuffled one by one: a fingerprint goes once to each bucket (leading bits of
    a variant) that holds some of its variants, and they are written out there, in blocks of
    bounded size.  Where many different fingerprints are close to each other, their bucket is split by further
    bits, down to single variants if need be, so such a group spreads over many tasks.  Equal texts share one fingerprint and are one row from the start, so thousands
    of copies weigh as much as one document.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of the group.  A NULL text counts as empty; texts without
    words have fingerprint 0 and are linked like others.  A row with a NULL id gets the component
    of its fingerprint, or NULL if no row with an id has that fingerprint.  Repeated ids are kept,
    row by row.  Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    if max_bits % 2 or not 0 <= max_bits <= BITS // 2:
        raise ValueError("max_bits must be even and at most 32")
    radius = max_bits // 2
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = prints.groupBy("print").agg(F.min("id").alias("first")).where("first IS NOT NULL")
    nodes = materialize(nodes, "fingerprint-nodes")
    # Buckets are about as full whatever the size of the table; each fingerprint has variants in several.
    lead = max(6, math.ceil(math.log2(max(1, nodes.count()) / AVERAGE)))
    most = FULL * AVERAGE * sum(math.comb(lead, k) for k in range(radius + 1))
    rows = _dealt(nodes.withColumns({"bucket": F.lit(0).cast("long"), "left": F.lit(radius)}), 0, lead, radius)
    links = []
    while rows is not None:
        counts = rows.groupBy("bucket").count().where(F.col("count") > most).select("bucket")
        full = materialize(counts, "full-buckets") if lead < BITS else counts.limit(0)
        split = not full.isEmpty()
        links.append(_linked(rows.join(full, "bucket", "left_anti") if split else rows, BITS - lead, max_bits))
        further = min(FURTHER, BITS - lead)
        rows = materialize(_dealt(rows.join(full, "bucket", "left_semi"), lead, further, radius), "split-buckets") if split else None
        lead += further
    links = reduce(DataFrame.unionByName, links)
    roots = connected(links)
    groups = nodes.join(roots, F.col("first") == F.col("node"), "left").select(
        "print", F.coalesce("root", "first").alias("component_id"))
    return prints.join(groups, "print", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
