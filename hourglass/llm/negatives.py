"""Hard negatives: close vectors of another label, found with exact integer scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.vectors import is_finite, matrix
from hourglass.session import materialize

#: The largest primes below 256.  Remainders of up to 125 keep sums of TERMS products below 2**24, exact in float32.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
TERMS = 1024
#: Anchors, and rows compared with them, that are multiplied at a time.
ANCHORS, ROWS = 512, 4096
#: Stands for "no score"; real ones are smaller in size.
NONE = np.iinfo(np.int64).min


def _balanced(x: np.ndarray, prime: int) -> np.ndarray:
    """``x`` (below 2**24) less a multiple of ``prime``, so that about half of it remains at most."""
    return x - np.rint(x * np.float32(1 / prime)) * np.float32(prime)


def exact_products(a: np.ndarray, b: np.ndarray, largest: int) -> np.ndarray:
    """``a @ b.T`` of integer matrices, none of whose values is larger than ``largest`` in size.

    Remainders modulo a few small primes are multiplied as float32 matrices.  Chinese remaindering puts the values
    together: each prime adds one digit between about minus and plus half of itself, so signs need no extra step.
    A quarter of the range is left spare for digits that rounding puts just past the half.
    """
    total, scale, digits = np.zeros((len(a), len(b)), np.int64), 1, []
    for prime in PRIMES:
        left, right = (((m + prime // 2) % prime - prime // 2).astype(np.float32) for m in (a, b))
        rest = np.zeros(total.shape, np.float32)
        for at in range(0, a.shape[1], TERMS):
            rest += _balanced(left[:, at:at + TERMS] @ right[:, at:at + TERMS].T, prime)
        rest = _balanced(rest, prime)
        for earlier, digit in digits:
            inverse = pow(earlier, -1, prime)
            rest = _balanced((rest - digit) * np.float32(inverse), prime)
        digits.append((prime, rest))
        total += rest.astype(np.int64) * scale
        scale *= prime
        if 8 * largest < 3 * scale:
            return total
    raise ValueError("vectors are too long for exact scores in 64 bits")


def _blocks(rows: DataFrame, size: int, *bounds: str) -> DataFrame:
    """(id, label, vector, *bounds) rows as blocks of at most ``size``, each column's values in one binary.

    The rows of a block are in the order of their ids.  ``width`` is the length of its vectors, ``longest`` the
    largest sum of squares.
    """
    long_columns = ["id", "label", *bounds]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                order = np.argsort(part["id"].to_numpy(), kind="stable")
                vectors = matrix(part["vector"])[order]
                kind = np.min_scalar_type(-int(np.abs(vectors).max(initial=1)) - 1)
                longest = (vectors.astype(float) ** 2).sum(axis=1).max()
                columns = [np.stack(part[c].to_numpy(zero_copy_only=False))[order] for c in long_columns]
                yield pa.RecordBatch.from_pydict({
                    **{c: [x.astype(np.int64).tobytes()] for c, x in zip(long_columns, columns)},
                    "vectors": [vectors.astype(kind).tobytes()], "kind": [kind.str],
                    "width": pa.array([vectors.shape[1]], pa.int32()), "longest": [longest]})

    return rows.select("id", "label", "vector", *bounds).mapInArrow(
        pack, ", ".join(f"{c} binary" for c in long_columns) + ", vectors binary, kind string, width int, longest double")


def _closest(anchors: DataFrame, rows: DataFrame, count: int, largest: int, same_label: bool) -> DataFrame:
    """(anchor, slot, id, score): each anchor's ``count`` highest-scoring rows of each task, the smallest ids first.

    With ``same_label``, rows of the anchor's label under other ids, in slot 0.  Otherwise rows of other labels whose
    score lies between ``low`` and ``high``, of which an anchor has one pair for each slot.
    """
    def read(batch: pa.RecordBatch, k: int, side: str) -> tuple[dict[str, np.ndarray], np.ndarray]:
        value = lambda name: batch[f"{side}_{name}"][k].as_py()
        found = {c: np.frombuffer(value(c), np.int64) for c in ("id", "label")}
        return found, np.frombuffer(value("vectors"), value("kind")).reshape(len(found["id"]), value("width")).astype(np.int64)

    def first(found: np.ndarray) -> np.ndarray:
        """The rows (anchor's place, slot, minus score, id) that stay: the first ``count`` of each place and slot."""
        found = found[:, np.lexsort(found[::-1])]
        start = np.r_[True, (found[:2, 1:] != found[:2, :-1]).any(axis=0)]
        at = np.arange(found.shape[1])
        return found[:, at - np.maximum.accumulate(np.where(start, at, 0)) < count]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for k in range(batch.num_rows):
                (a, left), (r, right) = read(batch, k, "a"), read(batch, k, "r")
                width = min(left.shape[1], right.shape[1])
                scores = exact_products(left[:, :width], right[:, :width], largest)
                alike = a["label"][:, None] == r["label"]
                if same_label:
                    slots = [alike & (a["id"][:, None] != r["id"])]
                else:
                    low, high = (np.frombuffer(batch[f"a_{c}"][k].as_py(), np.int64).reshape(len(left), -1) for c in ("low", "high"))
                    slots = [~alike & (scores >= low[:, [s]]) & (scores <= high[:, [s]]) for s in range(low.shape[1])]
                name = batch["a_id"][k].as_py()
                found = [best.get(name, np.zeros((4, 0), np.int64))]
                for slot, allowed in enumerate(slots):
                    places = np.flatnonzero(allowed.any(axis=1))
                    left_over = np.where(allowed[places], scores[places], NONE)
                    for _ in range(count):
                        at = left_over.argmax(axis=1)
                        top = left_over[np.arange(len(places)), at]
                        left_over[np.arange(len(places)), at] = NONE
                        known = top > NONE
                        found.append(np.stack([places[known], np.full(known.sum(), slot), -top[known], r["id"][at[known]]]))
                best[name] = first(np.concatenate(found, axis=1))
        for name, (place, slot, score, row) in best.items():
            yield pa.RecordBatch.from_arrays([np.frombuffer(name, np.int64)[place], slot, row, -score], ["anchor", "slot", "id", "score"])

    named = lambda blocks, side: blocks.select(*(F.col(c).alias(f"{side}_{c}") for c in blocks.columns if c != "longest"))
    pairs = named(rows, "r").hint("shuffle_replicate_nl").crossJoin(named(anchors, "a"))
    return pairs.mapInArrow(search, "anchor long, slot long, id long, score long")


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector",
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest rows of other labels that are not too close.

    ``vector_col`` holds arrays of integers (scale and round real ones first).  A score is the inner product with the
    anchor; higher ones come first, then smaller ids.  An anchor's positives are its first ``positives`` other rows of
    its label.  Negatives have other labels and between ``low`` and ``high`` percent of the positive's score, which
    leaves out rows that are so close that their label may be wrong; a negative score has none.

    The anchors (``is_anchor``, a condition on ``rows``) are compared with all rows, in blocks: each task multiplies
    blocks of both and keeps the best few of each anchor, so what is shuffled follows the anchors, not the pairs.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    Rows with a NULL id, label, vector or entry take no part, and of rows with the same id one does: that with the
    smallest label, then vector.  Shorter vectors count as filled up with zeros.  Anchors without positives, and pairs
    without negatives, have no row; an empty table gives none.  Other columns are ignored.
    """
    if not 0 <= low <= high:
        raise ValueError("low and high must be percentages in this order")
    used = rows.select(F.col(id_col).cast("long").alias("id"), F.struct(
        F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<long>").alias("vector")).alias("row"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    used = used.where(F.col("id").isNotNull() & F.col("row.label").isNotNull() & is_finite(F.col("row.vector")))
    used = materialize(used.groupBy("id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor")).select(
        "id", "row.*", "is_anchor"), "vectors")
    blocks = materialize(_blocks(used, ROWS), "vector-blocks")
    largest = int(blocks.agg(F.max("longest")).first()[0] or 0)
    anchors = used.where("is_anchor").drop("is_anchor")
    parts = anchors.count() // ANCHORS + 1

    order = [F.desc("score"), "id"]
    near = _closest(materialize(_blocks(anchors.repartition(parts, "id"), ANCHORS), "anchor-blocks"), blocks, positives, largest, True)
    near = near.withColumn("slot", F.row_number().over(Window.partitionBy("anchor").orderBy(*order)) - 1)
    near = materialize(near.where((F.col("slot") < positives) & (F.col("score") >= 0)), "positives")

    # Where an anchor has fewer positives, a range without scores stands for the others.
    score = lambda slot: F.max(F.when(F.col("slot") == slot, F.col("score")))
    share = lambda x, percent, up: F.expr(f"({x} div 100) * {percent} + (({x} % 100) * {percent} + {up}) div 100")
    bounds = near.groupBy(F.col("anchor").alias("id")).agg(*(score(k).alias(f"s{k}") for k in range(positives))).select(
        "id", F.array(*(F.coalesce(share(f"s{k}", low, 99), F.lit(1)) for k in range(positives))).alias("low"),
        F.array(*(F.coalesce(share(f"s{k}", high, 0), F.lit(0)) for k in range(positives))).alias("high"))
    ranged = materialize(_blocks(anchors.join(bounds, "id").repartition(parts, "id"), ANCHORS, "low", "high"), "anchor-blocks")
    far = _closest(ranged, blocks, negatives, largest, False)
    far = far.withColumn("rank", F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(*order))).where(F.col("rank") <= negatives)
    return far.select("anchor", "slot", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        near.withColumnsRenamed({"id": "positive_id", "score": "positive_score"}), ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
