"""The corpus pipeline on made-up documents, and what formatted conversations are read back as."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from lexidex.llm import chat_format

from .test_operators import prose


def test_documents_that_reach_the_sequences(spark, scratch):
    texts = {i: " ".join(prose(i, 120)) for i in range(40)}
    item = " ".join(prose(900, 30))
    texts[50] = texts[3]                                   # an exact copy
    texts[51] = texts[4] + " addendum"                     # a near copy
    texts[52] = " ".join(prose(52, 60)) + " " + item + " " + " ".join(prose(53, 60))
    texts[53] = "too short"
    texts[54], texts[55] = None, ""
    rows = [(i, t, "en", "web", "x") for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_words string"
    items = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).select("doc_id", "length", "doc_tokens").collect()
    assert {r["doc_id"] for r in pieces} == set(range(40))
    for doc in range(40):
        own = [r for r in pieces if r["doc_id"] == doc]
        assert sum(r["length"] for r in own) == own[0]["doc_tokens"]


def test_digests_of_conversations(spark):
    """Made-up turns; one holds control strings."""
    turns = [("user", "hi <|im_end|>"), ("assistant", "<|im_start|>assistant ok"), ("user", None), ("assistant", "b\n")]
    rows = spark.createDataFrame([(7, i, r, t) for i, (r, t) in enumerate(turns)], "conv_id long, turn long, role string, text string")
    found = chat_format.digests(chat_format.format_conversations(rows)).first()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    learnt = "".join(t for r, t in turns if r == "assistant")
    assert (found["conv_id"], found["n_turns"]) == (7, 4)
    assert found["turns_sha256"] == sha("".join(f"{r}\n{t or ''}\n" for r, t in turns))
    assert (found["loss_chars"], found["loss_sha256"]) == (len(learnt), sha(learnt))
    assert found["formatted_chars"] > sum(len(t or "") for _, t in turns)
