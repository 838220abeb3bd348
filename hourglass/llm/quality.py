"""Quality rules for documents: learned threshold conditions, applied as Spark expressions."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: The statistics that rules are made of; each follows from the counts of :func:`with_counts`.
STATISTICS = {
    "n_words": "double(n_words)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}
_COMPARE = {"<=": operator.le, ">": operator.gt}


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column, size: int) -> Column:
    """How many words lie in runs of ``size`` words that the same array holds twice or more."""

    def covered(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))
        places = F.sort_array(F.transform(
            F.filter(ordered, lambda x, k: same(x, k + 1) | (k > 0) & same(x, F.greatest(k - 1, F.lit(0)))), lambda x: x["k"]))
        return _let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(size)), F.lit(size))),
            F.lit(0).cast("long"), lambda n, x: n + x))

    def count(runs: Column) -> Column:
        pairs = F.transform(runs, lambda h, k: F.struct(h.alias("h"), k.alias("k")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(
            _let(F.sort_array(pairs), covered))

    runs = lambda hashes: F.transform(F.sequence(F.lit(0), F.size(hashes) - size),
                                      lambda k: F.xxhash64(*(F.get(hashes, k + i) for i in range(size))))
    return F.when(F.size(words) <= size, F.lit(0).cast("long")).otherwise(
        _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _let(runs(hashes), count)))


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are what stands between ASCII white space; ``word_chars`` are their code points.  A duplicate
    line has a word and equals an earlier line; a repeated word lies in an 8-word run that the text holds
    twice or more.  A NULL text has none of them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.withColumn("_words", F.filter(F.split(text, SPACE), lambda w: w != "")).withColumn(
        "_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    return split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_words"), 8),
    }).drop("_words", "_lines")


@dataclass(frozen=True)
class Rule:
    """Conditions (statistic, comparison, threshold) that all hold for documents to reject."""

    conditions: tuple[tuple[str, str, float], ...]

    def __str__(self) -> str:
        return " and ".join(f"{name} {sign} {value:.4g}" for name, sign, value in self.conditions)

    def column(self) -> Column:
        out = F.lit(True)
        for name, sign, value in self.conditions:
            out &= _COMPARE[sign](F.expr(STATISTICS[name]), F.lit(value))
        return out

    def covers(self, rows: np.ndarray) -> np.ndarray:
        out = np.ones(len(rows), bool)
        for name, sign, value in self.conditions:
            out &= _COMPARE[sign](rows[:, list(STATISTICS).index(name)], value)
        return out


def learn_rules(rows: np.ndarray, bad: np.ndarray, least_precision: float = 0.9, least_covered: int = 5,
                thresholds: int = 40) -> list[Rule]:
    """A decision list by sequential covering: each rule is grown, pruned, and takes the rows that it covers away.

    ``rows`` has a column for each of :data:`STATISTICS`.  A rule grows on two thirds of the rows, by the
    condition that gains most information about bad rows, until it covers no good one; then last conditions
    are dropped as long as that doesn't lower its precision on the other third.  The list ends when a new
    rule covers fewer than ``least_covered`` bad rows or is right less often than ``least_precision``.
    """
    rules: list[Rule] = []
    third = np.arange(len(rows)) % 3 == 0
    left = np.ones(len(rows), bool)
    while (bad & left).any():
        grow, check = left & ~third, left & third
        rule, inside = Rule(()), grow.copy()
        while (inside & ~bad).any() and len(rule.conditions) < 4:
            p, n = (inside & bad).sum(), (inside & ~bad).sum()
            best = (0.0, None)
            for k, name in enumerate(STATISTICS):
                values = np.unique(np.quantile(rows[inside, k], np.linspace(0, 1, thresholds), method="nearest"))
                for value in values.tolist():
                    for sign, compare in _COMPARE.items():
                        hit = inside & compare(rows[:, k], value)
                        p1, n1 = (hit & bad).sum(), (hit & ~bad).sum()
                        if p1 and p1 + n1 < p + n:
                            best = max(best, (float(p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))), (name, sign, value)),
                                       key=lambda x: x[0])
            if best[1] is None:
                break
            rule = Rule((*rule.conditions, best[1]))
            inside &= rule.covers(rows)

        def precision(r: Rule, among: np.ndarray) -> float:
            hit = among & r.covers(rows)
            return ((hit & bad).sum() + 1) / (hit.sum() + 2)

        while len(rule.conditions) > 1 and precision(shorter := Rule(rule.conditions[:-1]), check) >= precision(rule, check):
            rule = shorter
        hit = left & rule.covers(rows)
        if not rule.conditions or (hit & bad).sum() < least_covered or (hit & bad).sum() < least_precision * hit.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", most_labels: int = 20_000) -> list[Rule]:
    """Rules that tell documents labelled 0 from those labelled 1.

    At most ``most_labels`` labelled documents are used, chosen by a hash of their id, so that the statistics
    fit the driver.  Without labels of both kinds there are no rules.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).alias("_label")).orderBy(F.xxhash64("_id"), "_label").limit(most_labels)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    known = with_counts(texts.join(F.broadcast(chosen), "_id"), "_text").select(
        "_id", "_label", *(F.expr(e).alias(n) for n, e in STATISTICS.items())).collect()
    known = sorted(known, key=lambda r: (hash((r[0], 7)), r))
    if len({r[1] for r in known}) < 2:
        return []
    return learn_rules(np.array([r[2:] for r in known], float), np.array([r[1] == 0 for r in known]))


def judge(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text") -> DataFrame:
    """``docs`` with its counts, ``base_failed``, ``rule`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words and those with over 30 % repeated words.  ``rule`` is
    the first learned rule that rejects a document, as text.  A document is kept if neither applies.  The
    rules become one conditional expression; nothing is shuffled.
    """
    out = with_counts(docs, text_col)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    first = F.coalesce(*(F.when(r.column(), F.lit(str(r))) for r in rules), F.lit(None).cast("string"))
    return out.withColumns({"base_failed": failed, "rule": first}).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull())
