"""The stages keep clean documents and act on the others."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from hourglass.sources.tables import read_table


def test_each_stage_hands_on_documents(spark, small):
    docs = read_table(spark, small, "documents")
    columns, seen = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small)
        if name != "best-fit packing":
            assert docs.columns == columns
        docs = docs.checkpoint()
        seen.append(docs.count())
        if name == "benchmark decontamination":
            kept = {r.doc_id for r in docs.collect()}
    assert 100 < seen[4] < seen[3] <= seen[2] <= seen[1] < seen[0]
    assert {r.doc_id for r in docs.collect()} == kept
    total = docs.agg(F.sum("length"), F.countDistinct("sequence_id")).first()
    assert total[1] == -(-total[0] // 4096)


def test_odd_documents_pass(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_rows_that_share_an_id_are_told_apart(spark, small):
    text = lambda n: " ".join(f"w{n}x{k}" for k in range(60))
    item = read_table(spark, small, "benchmark").where("length(text) > 40").first().text
    rows = [(1, text(1)), (1, text(1)), (1, text(2)), (2, text(2)), (3, text(1)), (4, text(3)), (5, text(4)), (5, item), (None, text(5)), (None, text(3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    order = lambda found: sorted(((r.doc_id or 0, r.text) for r in found.collect()))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, small)
    want = [(0, text(5)), (1, text(1)), (1, text(2)), (4, text(3)), (5, text(4)), (5, item)]
    assert order(kept) == sorted(want)
    assert order(corpus_pipeline.drop_contaminated(spark, kept, small)) == sorted(want[:-1])
