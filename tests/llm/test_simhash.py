"""SimHash groups equal a comparison of all pairs."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hourglass.llm import simhash
from hourglass.llm.graph import connected


def slow_fingerprint(text, size=4):
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in
             text.replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, max_bits):
    """Smallest reachable id of each (id, fingerprint), by comparing all pairs until nothing changes."""
    root = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= max_bits and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_fingerprint_of_odd_texts():
    for text in ["", " \n\t ", "one", "One two", "a b c d e", "É É x X y Y " * 9, "w " * 70000]:
        assert simhash.fingerprint(text.encode()) == slow_fingerprint(text)


@pytest.mark.parametrize("full, further", [(4, 12), (0.0003, 12), (0, 29)])
def test_groups_equal_all_pairs(spark, monkeypatch, full, further):
    monkeypatch.setattr(simhash, "FULL", full)
    monkeypatch.setattr(simhash, "FURTHER", further)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=400)
        for _ in range(6):
            near = list(words)
            for _ in range(rng.randrange(5)):
                near[rng.randrange(len(near))] = rng.choice(vocabulary)
            texts.append(" ".join(near))
    texts += ["", None, "  ", "short", "short", "Short"]
    rows = [(i * 7 % 1000, t, "x") for i, t in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    prints = [(i, slow_fingerprint(t or "")) for i, t, _ in rows]
    want = slow_groups(prints, 4)
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {i: (p, want[i]) for i, p in prints}
    assert len(set(want.values())) < len(texts) - 40


@pytest.mark.parametrize("limit", [1, 500, 10**9])
def test_variant_blocks_do_not_change_the_groups(monkeypatch, limit):
    monkeypatch.setattr(simhash, "VARIANTS_AT_ONCE", limit)
    rng = random.Random(5)
    free = 12
    values = np.array([rng.randrange(1 << free) for _ in range(30)], np.uint64)
    label = simhash._collide(values, np.full(30, 1), free, 2)
    want = slow_groups(list(enumerate(map(int, values))), 2)
    assert label.tolist() == [want[i] for i in range(30)]


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    got = simhash.near_duplicates(spark.createDataFrame([(None, "a b"), (None, "c d"), (4, "a b"), (4, "a b")], schema))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got.collect()) == [(0, 0), (0, 4), (4, 4), (4, 4)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 5), (61, 60), (60, 59)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 62)}}
