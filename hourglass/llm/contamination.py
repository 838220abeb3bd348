"""Documents that hold benchmark items, also with small edits."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of benchmark text that are searched for in one pass over the documents.
BLOCK_CHARS = 2_000_000


def normal(text: str) -> str:
    """Lower case, with one space between words."""
    return " ".join(text.lower().split())


def split_item(text: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` pieces of nearly equal length, with their places: that many edits leave one of them whole."""
    ends = [len(text) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, text[a:b]) for a, b in zip(ends, ends[1:])]


def best_match(item: str, text: str, masks: dict[str, int] | None = None) -> tuple[int, int]:
    """(edit distance, end) of the passage of ``text`` that is closest to ``item``; the first one on ties.

    Myers' bit-parallel algorithm: one column of the distance table is a pair of bit vectors, one
    bit for each character of the item.
    """
    if masks is None:
        masks = match_masks(item)
    top, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    up, down, score = full, 0, len(item)
    best = (score, 0)
    for end, char in enumerate(text, 1):
        same = masks.get(char, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(level | up), up & level
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(same | down | rise)) & full, rise & (same | down) & full
        if score < best[0]:
            best = (score, end)
    return best


def match_masks(item: str) -> dict[str, int]:
    """For each character, the places of the item that hold it."""
    masks: dict[str, int] = defaultdict(int)
    for k, char in enumerate(item):
        masks[char] |= 1 << k
    return dict(masks)


class Finder:
    """Searches texts for many items at once."""

    def __init__(self, items: list[tuple[int, str]], budget: float):
        self.items = [(key, text, int(len(text) * budget), match_masks(text)) for key, text in items]
        places = defaultdict(list)
        for k, (_, text, edits, _) in enumerate(self.items):
            for at, piece in split_item(text, edits):
                places[piece].append((k, at))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, (len(piece), found))
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, str]]:
        """(item, distance, closest passage) for each item within its budget of some passage."""
        windows = defaultdict(list)
        for last, (size, found) in self.pieces.iter(text):
            for k, at in found:
                windows[k].append(last + 1 - size - at)
        for k, starts in windows.items():
            key, item, edits, masks = self.items[k]
            merged: list[list[int]] = []
            for start in sorted(set(starts)):
                a, b = max(0, start - edits), start + len(item) + edits
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = b
                else:
                    merged.append([a, b])
            distance, at, end = min((*best_match(item, text[a:b], masks), a) for a, b in merged)
            if distance <= edits:
                yield key, distance, text[max(0, end + at - len(item)):end + at]


def find_contamination(docs: DataFrame, benchmark: DataFrame, budget: float = 0.08, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that some passage of the document repeats.

    Both texts are compared in lower case with single spaces.  An item may differ from the passage
    by ``budget`` edits per character (insertions, deletions, substitutions).  It is split into one
    piece more than that many edits, so at least one piece occurs exactly; all pieces of all items
    are looked up in one pass over the text, and the places around hits are verified by their edit
    distance.

    Returns one row per pair: ``id_col``, ``item_col``, ``distance`` and ``passage`` (about the
    closest one, in normal form).  The benchmark is taken in blocks of bounded size, each sent to
    all tasks and held against all documents; no text is shuffled.  NULL and blank items and texts
    match nothing; equal items each get their rows, and so do repeated documents.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where(
        F.trim("text") != "")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARS) or 1
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    kind = rows.schema["doc"].dataType.simpleString()

    def search(block: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        sent = [(r.item, t) for r in part if (t := normal(r.text))]
        if not sent:
            return None
        shared = docs.sparkSession.sparkContext.broadcast(sent)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = Finder(shared.value, budget)
            for batch in batches:
                at, found = [], []
                for k, text in enumerate(batch.column("text")):
                    for hit in finder.find(normal(text.as_py())):
                        at.append(k)
                        found.append(hit)
                columns = zip(*found) if found else ([], [], [])
                types = (pa.int64(), pa.int32(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(at, pa.int64())), *map(pa.array, columns, types)],
                    ["doc", "item", "distance", "passage"])

        return rows.mapInArrow(scan, f"doc {kind}, item long, distance int, passage string")

    found = [x for x in map(search, range(blocks)) if x is not None]
    if not found:
        return rows.where("false").select(F.col("doc").alias(id_col), F.lit(0).cast("long").alias(item_col),
                                          F.lit(0).alias("distance"), F.col("text").alias("passage"))
    return reduce(DataFrame.unionByName, found).withColumnsRenamed({"doc": id_col, "item": item_col})
