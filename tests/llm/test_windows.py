"""Removed passages equal a plain loop over all windows."""

import random
from hashlib import sha256

import numpy as np

from hourglass.llm import windows


def slow(rows, size):
    first = {}
    for i, t in rows:
        words = (t or "").split()
        for k in range(len(words) - size + 1):
            if i is not None:
                w = tuple(words[k:k + size])
                first[w] = min(first.get(w, i), i)
    out = []
    for i, t in rows:
        words = (t or "").split()
        gone = {j for k in range(len(words) - size + 1) if i is not None and first[tuple(words[k:k + size])] < i
                for j in range(k, k + size)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        out.append((i, len(words), len(gone), kept, sha256(kept.encode()).hexdigest()))
    return out


def documents():
    rng = random.Random(1)
    passage = [f"p{i}" for i in range(40)]
    rows = []
    for i in range(60):
        words = rng.choices([f"w{i}" for i in range(50)], k=rng.randrange(1, 120))
        a = rng.randrange(30)
        if i % 3:
            at = rng.randrange(len(words))
            words[at:at] = passage[a:a + rng.randrange(3, 40)]
        rows.append((i * 37 % 61 - 20, rng.choice([" ", "\n", "\t "]).join(words)))
    long = " ".join(f"x{i}" for i in range(20000))
    return rows + [(500, long), (501, long + " more"), (502, ""), (503, None), (504, " é è "), (None, long),
                   (505, "a " * 40), (505, "a " * 40), (506, "a " * 12), (507, "a " * 13)]


def test_removal_equals_all_windows(spark, monkeypatch):
    monkeypatch.setattr(windows, "LEAST_GROUPS", 4)
    monkeypatch.setattr(windows, "TEXT_AT_ONCE", 5000)
    rows = documents()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, hashes int").repartition(5)
    got = windows.remove_repeats(docs, 5).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r)
    found = [(r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed), r.kept_text, r.kept_sha256) for r in got]
    # A no-break space belongs to a word here, so the plain loop must not split there.
    want = slow([(i, t.replace(" ", "_") if t else t) for i, t in rows], 5)
    want = [(*r[:3], r[3].replace("_", " "), sha256(r[3].replace("_", " ").encode()).hexdigest()) for r in want]
    assert sorted(found, key=key) == sorted(want, key=key)
    assert any(r[2] for r in found) and spark.createDataFrame([], docs.schema).transform(windows.remove_repeats).count() == 0


def test_numbers_survive_packing():
    for values in (np.sort(np.random.default_rng(1).integers(0, 2**64 - 1, 999, np.uint64)), np.array([-5, 3, 2**62]), np.zeros(0, np.int64)):
        assert (windows._unpack(windows._pack(values), values.dtype.type) == values).all()
