"""Text counts equal plain loops, and learned rules hold on documents that they have not seen."""

import random
import re
from collections import Counter

import numpy as np

from hourglass.llm import quality


def slow_counts(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = {r for r, n in Counter(runs).items() if n > 1}
    repeated = {i + k for i, r in enumerate(runs) if r in often for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


TEXTS = ["", None, " \n ", "one", "é日 $$ <b>\n\n a | b\n a | b\n a | b \n", "a b c d e f g h", "a b c d e f g h " * 2, "a b c d e f g h i " * 2,
         "x " * 500, "w\x1fv \x85   u", "s t u v w x y z 1 s t u v w x y z 2 t u v w x y z 2"]


def test_counts_of_odd_texts(spark):
    rng = random.Random(4)
    texts = TEXTS + [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, words string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.with_counts(docs).collect()}
    assert got == {i: slow_counts(t) for i, t in enumerate(texts)}


def document(rng, good):
    words = [rng.choice(["river", "stone", "light", "of", "and", "early"]) + str(rng.randrange(99)) for _ in range(rng.randrange(40, 200))]
    return " ".join(words if good else [w + rng.choice(["###", "$$", ""]) for w in words])


def test_rules_hold_on_unseen_documents(spark):
    rng = random.Random(2)
    rows = [(i, document(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "IF(doc_id % 50 = 7, 1 - truth, truth) AS quality")
    rules = quality.fit_rules(docs, labels)
    assert rules and all(r.conditions for r in rules)
    unseen = quality.judge(docs, rules).where("doc_id >= 300").collect()
    assert np.mean([r.kept == bool(r.truth) for r in unseen]) > 0.97


def test_rules_need_both_labels_and_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 0), (1, None)], "doc_id long, quality int")
    assert quality.fit_rules(docs, labels) == []
    assert [(r.base_failed, r.kept, r.rule) for r in quality.judge(docs, []).collect()] == [(True, False, None)] * 2
    assert quality.judge(docs.limit(0), []).count() == 0


def test_a_list_takes_covered_rows_away():
    rng = np.random.default_rng(1)
    rows = rng.random((900, len(quality.STATISTICS)))
    bad = (rows[:, 1] > 0.8) | (rows[:, 3] <= 0.1) & (rows[:, 2] > 0.5)
    rules = quality.learn_rules(rows, bad)
    found = np.any([r.covers(rows) for r in rules], axis=0)
    assert (found & ~bad).sum() <= 0.03 * bad.sum() and (found & bad).sum() >= 0.9 * bad.sum()
