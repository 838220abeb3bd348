"""Removed lines equal a search over all runs of lines."""

import random

from hourglass.llm.lines import remove_repeated_lines


def slow(rows, least):
    """Texts without each line that lies in a run of ``least`` words which an earlier place holds."""
    texts = {i: [x.strip() for x in t.split("\n") if x.strip()] for i, t in rows}
    first = {}
    runs = []
    for i in sorted(texts):
        for a in range(len(texts[i])):
            for b in range(a + 1, len(texts[i]) + 1):
                run = tuple(texts[i][a:b])
                if sum(len(x.split()) for x in run) >= least:
                    first.setdefault(run, (i, a))
                    runs.append((i, a, b, run))
    gone = {(i, k) for i, a, b, run in runs if first[run] < (i, a) for k in range(a, b)}
    out = {}
    for i, t in rows:
        n, kept = 0, []
        for x in t.split("\n"):
            if (i, n) not in gone or not x.strip():
                kept.append(x)
            n += bool(x.strip())
        out[i] = "\n".join(kept)
    return out


def test_removal_equals_all_runs(spark):
    rng = random.Random(8)
    pool = [" ".join(rng.choices("abcdefgh", k=rng.randrange(1, 7))) for _ in range(12)]
    rows = []
    for i in range(40):
        lines = [rng.choice(pool) if rng.random() < 0.6 else f"own {i} {k}" for k in range(rng.randrange(1, 16))]
        if rows and i % 5 == 0:
            lines = rows[-1][1].split("\n")
        if i % 4 == 0:
            lines.insert(rng.randrange(len(lines)), rng.choice(["", "  "]))
        rows.append((i, "\n".join(lines)))
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in rows], "doc_id long, text string, line string, start int")
    got = remove_repeated_lines(docs, 9).collect()
    want = slow(rows, 9)
    assert {r.doc_id: r.text for r in got} == want
    assert len(got) == len(rows) and sum(r.n_removed_lines for r in got) > 20
    assert all(r.line == "x" and r.start == 3 for r in got)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_lines(spark.createDataFrame([], schema)).count() == 0
    text = "one two three\nfour five"
    rows = [(1, text), (1, text), (None, text), (3, None), (4, ""), (5, "x\n" + text), (6, "alone"), (7, text + "\n\n")]
    got = sorted(map(tuple, remove_repeated_lines(spark.createDataFrame(rows, schema), 5).collect()), key=str)
    assert got == sorted([(1, text, 0), (1, text, 0), (None, text, 0), (3, None, 0), (4, "", 0), (5, "x", 2), (6, "alone", 0),
                          (7, "\n", 2)], key=str)
