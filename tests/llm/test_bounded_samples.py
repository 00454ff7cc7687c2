"""Line counts of the quality rules, samples of labelled documents, and the rows of wanted ids."""

from __future__ import annotations

from collections import Counter

from lexidex.llm import near_duplicates, quality_rules, toxicity


def test_repeated_lines_keep_their_outer_white_space(spark):
    texts = ["a b\r\nx\r\na b\r\n", " a\nb\n a", "a\nb\na ", "\n\n \n", None, "", "x\nx\nx"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r["n_dup_lines"] for r in quality_rules.text_statistics(docs).collect()}
    assert found == {0: 1, 1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 2}


def test_sample_holds_half_of_each_class_or_all_of_a_rare_one(spark):
    labels = spark.range(20_000).selectExpr("id as doc_id", "if(id % 100 = 0, 1, 0) as toxic")
    found = Counter(r["toxic"] for r in toxicity._sampled(labels, 2000).collect())
    assert found[1] == 200 and 850 < found[0] < 1150
    assert toxicity._sampled(labels, 100_000).count() == 20_000
    assert toxicity._sampled(labels.where("false"), 2000).isEmpty()


def test_very_long_texts_are_scored_though_never_trained_on(spark):
    rows = [(i, "you clown" if i % 2 else "fine words") for i in range(200)]
    rows += [(200, "fine " * 20_000 + "clown"), (201, "fine " * 20_000), (202, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(202)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(docs, labels).collect()}
    assert scores[200] > 0.5 > scores[201]
    none = {r["score"] for r in toxicity.score_documents(docs, labels.where("false")).collect()}
    assert none == {0.0} and toxicity.score_documents(docs.where("false"), labels).collect() == []


def test_rows_of_wanted_ids(spark):
    """The bitmap keeps every wanted row, repeated and negative ids included, and few others."""
    docs = spark.range(-20_000, 20_000).selectExpr("id as doc_id", "'t' as text")
    docs = docs.union(docs.where("doc_id = 7"))
    ids = spark.createDataFrame([(i,) for i in (-20_000, -1, 0, 7, 19_999)], "doc_id long")
    kept = [row.doc_id for row in near_duplicates._rows_of(ids, docs).collect()]
    assert {-20_000, -1, 0, 7, 19_999} <= set(kept) and kept.count(7) == 2 and len(kept) < 100
    assert near_duplicates._rows_of(ids.where("false"), docs).isEmpty()
