"""Quality scores: accuracy on held-out texts, and the cases without anything to learn from."""

from __future__ import annotations

from pyspark.sql import functions as F

from scorelake.llm import quality, queries
from tests.conftest import data_dir
from tests.llm.rows import documents, prose

LABELS = "doc_id long, quality int, text string"


def accuracy(rows):
    """The share of good and of bad held-out texts that are told as such."""
    good = [r["predicted"] for r in rows if r["held_out"] and r["quality"] == 1]
    bad = [1 - r["predicted"] for r in rows if r["held_out"] and r["quality"] == 0]
    return sum(good) / len(good), sum(bad) / len(bad)


def test_held_out_documents(spark):
    folder = data_dir("sf0.1")
    labels = queries.read(spark, folder, "labels").select("doc_id", "quality")
    rows = queries.document_quality(spark, folder).join(labels, "doc_id").collect()
    good, bad = accuracy(rows)
    assert good > 0.97 and bad > 0.7
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_scores_are_chances(spark):
    # Made-up texts: shouted ones are mostly bad, and a tenth of the labels are wrong.
    texts = [(i, prose(i, 60).upper() if i % 3 == 0 else prose(i, 60)) for i in range(600)]
    labels = spark.createDataFrame([(i, int((i % 3 > 0) != (i % 10 == 7)), "x") for i in range(600)], LABELS)
    rows = quality.judge(documents(spark, texts), labels).collect()
    shouted = [r["score"] for r in rows if r["doc_id"] % 3 == 0]
    others = [r["score"] for r in rows if r["doc_id"] % 3]
    assert 0.02 < sum(shouted) / len(shouted) < 0.25 and 0.75 < sum(others) / len(others) < 0.98


def test_odd_texts_and_few_labels(spark):
    docs = documents(spark)
    for labels, expected in (([], 1.0), ([(1, 1, "x"), (2, 1, "x")], 1.0), ([(3, 0, "x"), (3, 0, "x"), (9, None, "x")], 0.0)):
        rows = quality.judge(docs, spark.createDataFrame(labels, LABELS)).collect()
        assert len(rows) == docs.count() and all(abs(r["score"] - expected) < 1e-6 for r in rows)
    mixed = spark.createDataFrame([(i, i % 2, "x") for i in range(1, 12)], LABELS)
    rows = quality.judge(docs, mixed).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert len({r["score"] for r in rows if r["doc_id"] in (4, 5)}) == 1
    assert quality.judge(docs.where(F.lit(False)), mixed).collect() == []
