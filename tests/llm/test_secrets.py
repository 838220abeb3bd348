"""Spans equal plain regular expressions over every text.  All credentials here are made up for the tests."""

import random
import re

from hourglass.llm import secrets

MADE_UP = ["token = abcdefgh1", "PASSWORD:'short'", "api_key==x.y-z/1234", "apikey\"  : \"ABCDEFGH", "token=token: abcdefghij",
           "AKIA" + "Q7" * 8, "AKIAAKIA1", "0123456789abcdef" * 2, "f" * 31, "ghp_" + "a1B2" * 10, "-----BEGIN RSA PRIVATE KEY-----",
           "xoxb-1234567890ab", "sk_live_" + "9z" * 10, "secret=" + "AKIA" + "B" * 16]


def slow(text, kinds):
    out = []
    for n, k in enumerate(kinds):
        flags = re.A | (re.I if k.pattern.startswith("(?i)") else 0)
        pattern = r"[0-9a-f]+" if k.name == "hex" else k.pattern.removeprefix("(?i)")
        out += [(m.start(), n, k.name, m.end()) for m in re.finditer(pattern, text, flags) if len(m[k.group]) >= k.least]
    return sorted(out)


def test_spans_equal_plain_patterns(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice([x, " ", "é😀 ", "word\n", "=", "ab12"]) for x in rng.choices(MADE_UP, k=8)) for _ in range(80)]
    texts += [*MADE_UP, "", None, " ", "pass", "tok en", "token=abcdefgh " * 300]
    kinds = secrets.BASE + secrets.FORMATS
    rows = [(i if i % 9 else None, t, i) for i, t in enumerate(texts)] + [(1, texts[1], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int")
    got = sorted((r.doc_id or -1, [tuple(x) for x in r.found]) for r in secrets.find_secrets(docs).collect())
    assert got == sorted((i or -1, slow(t or "", kinds)) for i, t, _ in rows)
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_trigram_queries():
    assert secrets.trigram_query(r"AKIA[A-Z0-9]+") == [[frozenset({"aki", "kia"})]]
    assert secrets.trigram_query(r"[0-9a-f]{32,}") == []
    assert secrets.trigram_query(r"ab?cd[0-9]+(x|yz)wv") == [[frozenset({"abc", "bcd"}), frozenset({"acd"})], [frozenset({"xwv"}), frozenset({"yzw", "zwv"})]]
    assert secrets.trigram_query(r"(?:abc)*de") == []
