"""Small hand-made cases with answers worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from lexidex.operators import corpus, index, legacy, scoring, search, tokens
from lexidex.operators.spelling import spell_suggest

FOUR = [
    (1, "The whale, the sea.\n\nA whale's tale"),
    (2, "Whale ahead\nthe whale"),
    (3, "the café re-opens 24h"),
    (4, "1234 !!!"),
]


@pytest.fixture()
def four(spark):
    return spark.createDataFrame(FOUR, "doc_id bigint, text string")


@pytest.fixture()
def vocab_of_four(four):
    return index.corpus_vocabulary(four)


def test_vocabulary(four):
    got = sorted(r.term for r in index.corpus_vocabulary(four).collect())
    assert got == "a ahead caf h opens re s sea tale the whale".split()


def test_three_tokenizers(four):
    lines = tokens.line_scan(four.where("doc_id = 3"))
    assert [r.term for r in tokens.tokenize_ascii(lines).collect()] == "the caf re opens h".split()
    assert [r.term for r in tokens.tokenize_strip(lines).collect()] == "the café reopens h".split()
    words = tokens.tokenize_words(four.where("doc_id = 3")).orderBy("pos").collect()
    assert [r.term for r in words] == "the café re opens 24h".split()
    counts = {r.doc_id: r.n for r in tokens.tokenize_words(four)
              .groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {1: 7, 2: 4, 3: 5, 4: 1}


def test_idf_and_tfidf(four):
    idf = {r.term: r for r in scoring.idf_table(four).collect()}
    assert idf["whale"].idf == pytest.approx(0.301029996, abs=1e-9)
    assert idf["the"].idf == pytest.approx(0.124938737, abs=1e-9)
    assert idf["whale"].n_docs == 4
    rows = {(r.term, r.doc_id): r for r in scoring.ranked_postings(four).collect()}
    w2, w1 = rows[("whale", 2)], rows[("whale", 1)]
    assert (w2.tf, w2.rank, w2.first_line) == (0.5, 1, 1)
    assert w2.tfidf == pytest.approx(0.150514998, abs=1e-9)
    assert (w1.tf, w1.rank, w1.first_line) == (0.25, 2, 1)
    assert w1.tfidf == pytest.approx(0.075257499, abs=1e-9)
    lp = {(r.term, r.doc_id): r.line_nos for r in index.line_postings(four).collect()}
    assert lp[("whale", 1)] == [1, 3] and lp[("whale", 2)] == [1, 2]


def test_search_found_corrected_and_unmatched(spark, four, vocab_of_four):
    log = spark.createDataFrame(
        [(1, "whale"), (2, "whael"), (3, "999"), (4, None), (5, "  "), (6, "x" * 201),
         (7, " WHALE\t")], "query_id bigint, query string")
    post = scoring.ranked_postings(four, vocab_of_four)
    hits = search.search(log, post, four, vocab_of_four).orderBy("query_id", "hit_no").collect()
    whale = [h for h in hits if h.query_id == 1]
    assert [(h.doc_id, h.line_no, h.snippet) for h in whale] == [
        (1, 1, "The <mark> whale </mark> the sea")]
    assert [h.query_id for h in hits] == [1, 2, 7]
    report = {r.query_id: r for r in search.search_report(log, post, four, vocab_of_four).collect()}
    assert (report[1].status, report[1].n_hits) == ("found", 1)
    assert (report[2].status, report[2].term, report[2].alt1, report[2].alt2) == \
        ("corrected", "whale", "tale", "ahead")
    assert (report[3].status, report[3].term) == ("no_match", None)
    assert [report[i].status for i in (4, 5, 6)] == ["invalid"] * 3
    kept = search.search(log, post, four, vocab_of_four, drop_unmatched=False) \
        .where("query_id = 1").orderBy("hit_no").collect()
    assert [(h.hit_no, h.doc_id, h.snippet is None) for h in kept] == [(1, 2, True), (2, 1, False)]


def test_spell_suggest_ratios(spark, vocab_of_four):
    unknown = spark.createDataFrame([("whael",)], "term string")
    got = [(r.rank, r.candidate, round(r.ratio, 3))
           for r in spell_suggest(unknown, vocab_of_four).orderBy("rank").collect()]
    assert got == [(1, "whale", 1.0), (2, "tale", 0.667), (3, "ahead", 0.6)]


def test_lines_with_bom_and_crlf(spark):
    raw = spark.createDataFrame([(1, 1, None, None, 200, b"\xef\xbb\xbfone\r\n\r\ntwo\n")],
                                "fetch_id bigint, book_id bigint, url string, "
                                "fetched_at timestamp, http_status int, content binary")
    docs = corpus.corpus_docs(raw)
    assert [r.text for r in docs.collect()] == ["one\r\n\r\ntwo\n"]
    assert [r.line for r in tokens.line_scan(docs).orderBy("line_no").collect()] == ["one", "", "two"]


def test_rank_is_numeric(spark):
    lines = spark.createDataFrame(
        [("tf/a", 1, "w a.txt\t5.0E-4"), ("tf/a", 2, "w b.txt\t0.05"), ("tf/a", 3, "w c.txt\tNaN"),
         ("tf/a", 4, "w d.txt"), ("tf/a", 5, "w e.txt\t1.5d")],
        "file_name string, line_no bigint, line string")
    accepted, rejected = legacy.tf_lines(lines)
    ranked = legacy.rank_tf(accepted).orderBy("rank").collect()
    assert [(r.doc, r.rank) for r in ranked] == [("b.txt", 1), ("a.txt", 2)]
    assert sorted(r.line_no for r in rejected.collect()) == [3, 4, 5]


def test_invalid_utf8_anywhere_is_rejected(spark):
    # Made-up bodies with deliberately broken UTF-8: a stray FF, one after 100 KB of
    # valid text, an overlong sequence and an encoded surrogate.
    body_ok = b"a" * 100_000
    raw = spark.createDataFrame(
        [(1, 1, None, None, 200, b"\x61\xff"), (2, 2, None, None, 200, body_ok + b"\xff"),
         (3, 3, None, None, 200, b"\xc0\xaf"), (4, 4, None, None, 200, b"\xed\xa0\x80"),
         (5, 5, None, None, 200, "é".encode())],
        "fetch_id bigint, book_id bigint, url string, fetched_at timestamp, "
        "http_status int, content binary")
    checked = {r.fetch_id: r.valid for r in corpus.encoding_check(raw).collect()}
    assert checked == {1: False, 2: False, 3: False, 4: False, 5: True}


def test_slug_dedup_keeps_highest_id(spark):
    fetches = spark.createDataFrame(
        [(i, i, None, None, 200, b"body") for i in (1, 2, 3)],
        "fetch_id bigint, book_id bigint, url string, fetched_at timestamp, "
        "http_status int, content binary")
    pages = spark.createDataFrame(
        [(1, None, None, '<h1 itemprop="name">A B</h1>'),
         (2, None, None, '<h1 itemprop="name">A-B</h1>'),
         (3, None, None, '<h2 itemprop="name">C</h2>')],
        "book_id bigint, url string, fetched_at timestamp, html string")
    got = [(r.slug, r.book_id) for r in corpus.book_ingest(fetches, pages).collect()]
    assert got == [("A_B.txt", 2)]


def test_subset_slot_is_used_by_invalid_body(spark):
    # Made-up bodies; the first is deliberately broken UTF-8.
    rows = [(i, i, None, None, 200, (b"\xff" if i == 1 else b"word%d" % i)) for i in range(1, 32)]
    fetches = spark.createDataFrame(rows, "fetch_id bigint, book_id bigint, url string, "
                                          "fetched_at timestamp, http_status int, content binary")
    chosen = index.first_candidates(fetches, 30)
    picked = fetches.join(chosen, "book_id", "left_semi")
    ids = {d for r in index.inverted_index(corpus.corpus_docs(picked)).collect() for d in r.doc_ids}
    assert ids == set(range(2, 31))


def test_split_rank_equals_window_rank(spark):
    from lexidex.operators.ranking import split_rank, with_rank
    # One hot key holding most rows, many small keys and ties on the order column.
    rows = [("hot", i % 7, i) for i in range(3000)] + [(f"k{i % 50}", i % 3, i) for i in range(500)]
    df = spark.createDataFrame(rows, "term string, tf bigint, doc_id bigint")
    order = [F.desc("tf"), F.asc("doc_id")]
    a = {(r.term, r.doc_id): (r.rank, r.df) for r in
         with_rank(df, ["term"], order, group_size="df").collect()}
    b = {(r.term, r.doc_id): (r.rank, r.df) for r in
         split_rank(df, ["term"], order, group_size="df").collect()}
    assert a == b


def test_salted_join_keeps_every_pair(spark):
    from lexidex.operators.ranking import salted_join
    many = spark.createDataFrame([(i, "hot" if i % 3 else f"w{i % 5}") for i in range(600)],
                                 "query_id bigint, term string")
    few = spark.createDataFrame([("hot", 1), ("hot", 2), ("w0", 3), ("w3", 4)],
                                "term string, doc_id bigint")
    plain = sorted(tuple(r) for r in many.join(few, "term").select("query_id", "doc_id").collect())
    salted = sorted(tuple(r) for r in salted_join(many, few, "term", "query_id", per_salt=7)
                    .select("query_id", "doc_id").collect())
    assert salted == plain


def test_folder_of_book_files(spark, scratch):
    import os
    # Made-up book files: one with a byte-order mark and CRLF line ends, one whose last
    # byte is deliberately not UTF-8, and a non-text file that is skipped.
    files = {"Sea_Tales.txt": b"\xef\xbb\xbfThe whale\r\nthe sea\r\n",
             "Bad.txt": b"word \xff", "notes.md": b"skip"}
    for name, body in files.items():
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(body)
    docs, rejected = corpus.files_corpus(spark, scratch)
    assert [(r.doc_id, r.text) for r in docs.collect()] == [("Sea_Tales.txt", "The whale\r\nthe sea\r\n")]
    assert [(r.doc_id, r.n_bytes) for r in rejected.collect()] == [("Bad.txt", 6)]
    lines = tokens.line_scan(docs).orderBy("line_no").collect()
    assert [r.line for r in lines] == ["The whale", "the sea"]


def test_matched_counts_agree_with_the_fetched_lines(spark):
    """Made-up texts: capitals, hyphens, noise within words, and first lines that don't show the word."""
    texts = ["Whale\nthe whale", "re-opens reopens\nopens", "sea's sea, SEA", "sea's\nsea", "", None, "a,b a\r\nb"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    words = spark.createDataFrame([(w,) for w in ("whale", "opens", "reopens", "sea", "s", "a", "b")], "term string")
    postings = scoring.ranked_postings(docs, words)
    fetched = {(r.term, r.doc_id, r.line_no, r.matched) for r in search.posting_snippets(postings, docs).collect()}
    counts = scoring.matched_counts(docs, words).collect()
    assert {(r.term, r.doc_id, r.first_line, r.matched) for r in counts} == fetched
    assert {(r.term, r.doc_id): r.n for r in counts} == {(r.term, r.doc_id): r.n for r in postings.collect()}
    assert {r.matched for r in counts} == {True, False}
