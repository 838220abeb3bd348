"""Totals follow inserted, revised and deleted documents, and a batch counts once."""

import os

from pyspark.sql import functions as F

from hourglass.llm import token_counts as tc
from hourglass.session import new_table_path
from hourglass.sources.tables import read_table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_totals_after_changes(spark):
    def counted(rows):
        return tc.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), FILE, "v1")

    def total():
        return sorted((r.source or "", r.lang or "", r.documents, r.tokens) for r in tc.totals(spark, table).collect())

    table = new_table_path(spark, "counts")
    rows = [(1, "a b c", "s", "en"), (2, "d", "s", "en"), (3, "e f", "t", None), (4, None, None, "de"), (4, None, None, "de")]
    first = tc.changes(None, counted(rows))
    assert tc.commit(spark, table, "1", first) and not tc.commit(spark, table, "1", first)
    assert total() == [("", "de", 2, 0), ("s", "en", 2, 4), ("t", "", 1, 2)]
    # Document 1 gets a longer text, 2 moves to another source, and 3 is deleted.
    second = tc.changes(counted(rows[:3]), counted([(1, "a b c d e", "s", "en"), (2, "d", "t", "en")]))
    assert tc.commit(spark, table, "2", second) and not tc.commit(spark, table, "2", second)
    assert total() == [("", "de", 2, 0), ("s", "en", 1, 5), ("t", "en", 1, 1)]
    assert tc.commit(spark, table, "3", tc.changes(None, counted([]))) and len(total()) == 3


def test_batches_end_at_the_totals_of_the_whole_table(spark, small):
    docs = read_table(spark, small, "documents")
    count = lambda rows: tc.count_tokens(rows, FILE, "word_bpe_49k")
    tenth = F.pmod(F.xxhash64("doc_id"), F.lit(10))
    late, changed, removed, others = (count(docs.where(rows)) for rows in (tenth == 0, tenth == 1, tenth == 2, tenth > 2))
    # The drafts are made up for the test: half of each text, from another source.
    drafts = count(docs.where(tenth == 1).withColumns({"text": F.expr("left(text, length(text) div 2)"), "source": F.lit("draft")}))
    table = new_table_path(spark, "totals")
    for batch, delta in (("first-load", tc.changes(None, others.unionByName(removed).unionByName(drafts))),
                         ("revisions", tc.changes(drafts, changed.unionByName(late))),
                         ("deletions", tc.changes(removed, None)), ("deletions", tc.changes(removed, None)),
                         ("restored", tc.changes(None, removed))):
        tc.commit(spark, table, batch, delta)
    found = tc.totals(spark, table)
    assert {f.split("batch=")[1].split("/")[0] for f in found.inputFiles()} == {"first-load", "revisions", "deletions", "restored"}
    whole = tc.changes(None, tc.count_tokens(read_table(spark, small, "documents"), FILE, "word_bpe_49k"))
    rows = lambda totals: sorted(map(str, totals.select(*tc.KEYS, "documents", "tokens").collect()))
    assert rows(found) == rows(whole)
