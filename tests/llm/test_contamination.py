"""Benchmark hits equal a full edit-distance search."""

import random

from hourglass.llm.contamination import BLOCK_CHARS, best_match, find_contamination, normal
import hourglass.llm.contamination as contamination


def slow_match(item, text):
    """Least edit distance between the item and any passage, row by row."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for char in text:
        new = [0]
        for k, c in enumerate(item, 1):
            new.append(min(row[k] + 1, new[-1] + 1, row[k - 1] + (c != char)))
        row, best = new, min(best, new[-1])
    return best


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        k = rng.randrange(len(chars))
        chars[k:k + 1] = rng.choice([[], [rng.choice("abc")], [chars[k], "z"]])
    return "".join(chars)


def test_distance_equals_the_table():
    rng = random.Random(9)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randrange(1, 90))) for _ in range(2))
        assert best_match(item, text)[0] == min(len(item), slow_match(item, text))


def test_hits_equal_a_full_search(spark, monkeypatch):
    rng = random.Random(10)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randrange(2, 8)))
    items = [(i, " ".join(word() for _ in range(rng.randrange(4, 25)))) for i in range(12)]
    texts = []
    for i in range(60):
        passage = edited(rng, rng.choice(items)[1], rng.randrange(14)).replace(" ", "\n").upper() if i % 3 else ""
        texts.append(" ".join(word() for _ in range(10)) + passage + " ".join(word() for _ in range(10)))
    rows = list(enumerate([*texts, "", None, items[0][1], items[0][1]]))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*items, (50, None), (51, " "), (52, items[0][1])], "item_id long, text string")
    want = {(i, k): d for i, t in rows for k, x in [*items, (52, items[0][1])]
            if t and (d := slow_match(normal(x), normal(t))) <= int(len(normal(x)) * 0.1)}
    for block in (BLOCK_CHARS, 200):
        monkeypatch.setattr(contamination, "BLOCK_CHARS", block)
        got = find_contamination(docs, bench, 0.1).collect()
        assert {(r.doc_id, r.item_id): r.distance for r in got} == want and len(got) == len(want) > 20
    assert find_contamination(docs, bench.limit(0)).count() == 0 == find_contamination(docs.limit(0), bench).count()
