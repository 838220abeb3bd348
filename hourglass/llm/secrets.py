"""Credentials in texts, found with a trigram index."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_tree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """A kind of secret: a pattern whose matches need at least ``least`` characters in ``group``."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assignments to telling names, access keys and long hexadecimal numbers.
BASE = (
    Kind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 16),
    Kind("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Published token formats.
FORMATS = (
    Kind("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Kind("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Kind("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Kind("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Kind("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
)
MOST_STRINGS = 64


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a text must hold, in lower case, to match: of each list, all trigrams of one alternative.

    An empty query means that the pattern has no mandatory trigram, so every text must be scanned.
    """
    query: list[list[frozenset[str]]] = []

    def close(strings: set[str]) -> set[str]:
        if all(len(s) > 2 for s in strings):
            query.append(sorted((frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings), key=sorted))
        return {""}

    def strings(tree) -> set[str] | None:
        """All strings that a part of the pattern can match, if they are few."""
        out = {""}
        for kind, value in tree:
            name = str(kind)
            if name == "LITERAL":
                part = {chr(value).lower()}
            elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
                part = {chr(v).lower() for _, v in value}
            elif name == "SUBPATTERN":
                part = strings(value[3])
            elif name == "BRANCH":
                parts = [strings(t) for t in value[1]]
                part = None if None in parts else set().union(*parts)
            elif name == "MAX_REPEAT" and value[1] == 1:
                part = strings(value[2])
                part = None if part is None else part | {""}
            else:
                part = None
            if part is None or len(out) * len(part) > MOST_STRINGS:
                return None
            out = {a + b for a in out for b in part}
        return out

    run = {""}
    for item in regex_tree.parse(pattern):
        part = strings([item])
        if part is None or len(run) * len(part) > MOST_STRINGS:
            run = close(run)
        if part is not None:
            run = {a + b for a in run for b in part}
    close(run)
    return query


def candidates(docs: DataFrame, kinds: Sequence[Kind], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, one boolean per kind that has mandatory trigrams): the documents whose trigrams allow a match.

    The index holds the trigrams that some query asks for: a posting is (trigram, id).  Postings are
    intersected by document, after those of a document were combined within each task.
    """
    queries = {k.name: q for k in kinds if (q := trigram_query(k.pattern))}
    wanted = sorted({t for q in queries.values() for either in q for each in either for t in each})
    lower = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    postings = lower.select("id", F.explode(F.array_compact(F.array(
        *(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in wanted)))).alias("trigram"))
    has = {t: f"_t{i}" for i, t in enumerate(wanted)}
    found = postings.groupBy("id").agg(*(F.max(F.col("trigram") == t).alias(c) for t, c in has.items()))
    both, either = lambda xs: reduce(Column.__and__, xs), lambda xs: reduce(Column.__or__, xs)
    flags = {name: both([either([both([F.col(has[t]) for t in sorted(each)]) for each in part]) for part in query])
             for name, query in queries.items()}
    return found.select("id", *(c.alias(name) for name, c in flags.items())).where(either([F.col(n) for n in flags]))


def _spans(text: Column, kind: Kind) -> Column:
    """Start and end, in code points, of the leftmost non-overlapping matches that are long enough."""
    pattern = F.lit(kind.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    core = F.regexp_extract_all(text, pattern, F.lit(kind.group)) if kind.group else found
    parts = F.arrays_zip(F.split(text, kind.pattern).alias("gap"), found.alias("all"), core.alias("core"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["all"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        long = F.coalesce(F.length(x["core"]), F.lit(0)) >= kind.least
        return F.struct(end.alias("at"), F.when(long, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(kind.pattern), F.aggregate(parts, start, step, lambda s: s["spans"])).otherwise(start["spans"])


def find_secrets(docs: DataFrame, kinds: Sequence[Kind] = BASE + FORMATS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(``id_col``, ``found``): the secrets of each text as an array of (start, kind number, kind, end), in order.

    Each kind's pattern gives a Boolean query of trigrams.  Only documents whose trigrams satisfy it are
    searched with the pattern; kinds without mandatory trigrams (hexadecimal numbers) are searched in all.
    Places count code points, the end excluded.  Every input row gives one row; a NULL text has no secrets,
    NULL and repeated ids are treated like others.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    flags = candidates(docs, kinds, id_col, text_col)
    rows = rows.join(flags, F.col("_id").eqNullSafe(F.col("id")), "left")
    none = F.array().cast("array<struct<start:int,end:int>>")

    def found(number: int, kind: Kind) -> Column:
        spans = _spans(F.col("_text"), kind)
        if kind.name in flags.columns:
            spans = F.when(F.col(kind.name), spans).otherwise(none)
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(number).alias("number"), F.lit(kind.name).alias("kind"), s["end"].alias("end")))

    return rows.select(F.col("_id").alias(id_col), F.sort_array(F.concat(*(found(n, k) for n, k in enumerate(kinds)))).alias("found"))
