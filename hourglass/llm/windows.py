"""Removal of word passages that an earlier document holds too."""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.words import word_hashes

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Windows that one group compares, about, and the least number of groups, so that many tasks share small tables too.
WINDOWS_A_GROUP, LEAST_GROUPS = 2_000_000, 128
#: Bytes of text that a task turns into windows at a time; a longer text is taken alone.
TEXT_AT_ONCE = 16 << 20


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash (a polynomial over word hashes, modulo 2**64) of every ``size`` consecutive words."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= BASE
        out += words[k:k + n]
    return out


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts whose texts have about :data:`TEXT_AT_ONCE` bytes."""
    block = np.cumsum([len(t.as_buffer()) for t in batch.column(1)]) // TEXT_AT_ONCE
    cuts = np.r_[0, np.flatnonzero(np.diff(block)) + 1, len(block)]
    return (batch.slice(a, b - a) for a, b in zip(cuts.tolist(), cuts[1:].tolist()) if b > a)


def _pack(values: np.ndarray) -> bytes:
    """Ascending numbers as compressed differences, one byte plane after the other."""
    planes = np.diff(values, prepend=values.dtype.type(0)).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], n * width, "zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel(), dtype=kind)


def _repeats(docs: DataFrame, size: int, groups: int) -> DataFrame:
    """(id, hashes): the hashes of each document's windows that also start in a document with a smaller id.

    A task sends each distinct hash of its batch once, with the smallest id that has it; for the
    other documents of the batch the answer is known at once.  So a passage that a third of all
    documents hold reaches the group that compares it once per batch, not once per document.
    """
    bits = int(math.log2(groups))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _parts(whole)):
            ids = batch.column(0).to_numpy()
            order = np.argsort(ids, kind="stable")
            hashes, lengths = [], []
            for i in order:
                hashes.append(window_hashes(word_hashes(batch.column(1)[int(i)].as_py().split()), size))
                lengths.append(len(hashes[-1]))
            ids, hashes = ids[order], np.concatenate(hashes or [np.zeros(0, np.uint64)])
            doc = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
            order = np.argsort(hashes, kind="stable")
            hashes, doc = hashes[order], doc[order]
            new = np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)]
            first = ids[doc[np.maximum.accumulate(np.where(new, np.arange(len(hashes)), 0))]] if len(hashes) else ids
            yield from _answers(ids[doc[~new]], hashes[~new], first[~new])
            hashes, doc = hashes[new], doc[new]
            ends = np.searchsorted(hashes >> np.uint64(64 - bits), np.arange(groups + 1)) 
            rows = []
            for group in range(groups):
                a, b = ends[group], ends[group + 1]
                if a < b:
                    used, who = np.unique(doc[a:b], return_inverse=True)
                    who = who.astype(np.uint16 if len(used) < 1 << 16 else np.uint32)
                    rows.append((group, None, _pack(hashes[a:b]), _pack(ids[used]), who.tobytes()))
            yield _batch(rows)

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        answers = table.filter(table["id"].is_valid())
        asked = table.filter(table["id"].is_null())
        hashes, ids = [], []
        for h, i, w in zip(*(asked[c].to_pylist() for c in ("hashes", "ids", "who"))):
            hashes.append(_unpack(h, np.uint64))
            known = _unpack(i, np.int64)
            ids.append(known[np.frombuffer(w, np.uint16 if len(known) < 1 << 16 else np.uint32)])
        out = [answers.select(["id", "hashes"])]
        if hashes:
            hashes, ids = np.concatenate(hashes), np.concatenate(ids)
            order = np.argsort(hashes, kind="stable")
            hashes, ids = hashes[order], ids[order]
            starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
            first = np.repeat(np.minimum.reduceat(ids, starts), np.diff(np.r_[starts, len(ids)]))
            out += [pa.Table.from_batches([b]).select(["id", "hashes"]) for b in _answers(ids, hashes, first)]
        return pa.concat_tables(out)

    sent = docs.mapInArrow(send, "part int, id long, hashes binary, ids binary, who binary")
    return sent.groupBy("part").applyInArrow(compare, "id long, hashes binary")


_SENT = pa.schema([("part", pa.int32()), ("id", pa.int64()), ("hashes", pa.binary()), ("ids", pa.binary()), ("who", pa.binary())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(_SENT)], schema=_SENT)


def _answers(ids: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each document with the hashes for which a smaller id is known; parts below 0 spread the rows."""
    later = ids > first
    ids, hashes = ids[later], hashes[later]
    order = np.lexsort((hashes, ids))
    ids, hashes = ids[order], hashes[order]
    starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]][:len(ids)])
    ends = np.r_[starts[1:], len(ids)]
    yield _batch([(-1 - int(ids[a]) % 4096, int(ids[a]), np.unique(hashes[a:b]).tobytes(), None, None)
                  for a, b in zip(starts, ends)])


def remove_repeats(docs: DataFrame, size: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the passages of ``size`` words or more that an earlier document holds.

    Words are what stands between ASCII white space, unchanged.  A window is ``size`` consecutive
    words of one document.  Every word goes that lies in a window whose words also start somewhere
    in a document with a smaller id; overlapping windows merge into maximal removed intervals.
    Windows are compared by 64-bit hashes over the whole table, as the documents came in.

    Returns one row per input row: ``id_col``, ``n_words``, ``removed`` (array of intervals with
    ``start`` and ``end`` in words, the end excluded) and ``kept_text`` (the other words, joined by
    one space), with ``kept_sha256`` of it.  A NULL text has no words.  Rows with a NULL id are kept
    whole and are nobody's earlier copy.  Rows with the same id never count as earlier copies of
    each other.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 << math.ceil(math.log2(max(LEAST_GROUPS, total / 6 / WINDOWS_A_GROUP)))
    found = _repeats(docs.where("id IS NOT NULL"), size, groups)
    found = found.groupBy("id").agg(F.collect_list("hashes").alias("hashes"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_cut(t.as_py(), h.as_py(), size) for t, h in zip(batch.column("text"), batch.column("hashes"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array([r[k] for r in rows], f.type) for k, f in enumerate(_CUT))],
                ["id", *_CUT.names])

    out = docs.join(found, "id", "left").select("id", "text", "hashes").mapInArrow(
        cut, "id long, n_words long, removed array<struct<start: long, end: long>>, kept_text string, kept_sha256 string")
    return out.withColumnRenamed("id", id_col)


_CUT = pa.schema([("n_words", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                  ("kept_text", pa.string()), ("kept_sha256", pa.string())])


def _cut(text: bytes, repeated: list[bytes] | None, size: int) -> tuple:
    words, spans = text.split(), []
    if repeated:
        at = np.flatnonzero(np.isin(window_hashes(word_hashes(words), size), np.frombuffer(b"".join(repeated), np.uint64)))
        breaks = np.flatnonzero(np.diff(at) > size)
        spans = [(int(a), int(b) + size) for a, b in zip(at[np.r_[0, breaks + 1]], at[np.r_[breaks, len(at) - 1]])]
    kept, last = [], 0
    for a, b in spans:
        kept += words[last:a]
        last = b
    kept = b" ".join(kept + words[last:])
    return len(words), [{"start": a, "end": b} for a, b in spans], kept.decode(), sha256(kept).hexdigest()
