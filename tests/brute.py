"""Brute-force versions of the jobs in plain Python, written from the definitions of
the results, for comparison with the Spark plans on small tables."""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from functools import cache

import pyarrow.parquet as pq
import regex

EOL = regex.compile(r"\r\n|\r|\n")
ASCII = regex.compile(r"[a-z]+")
WORD = regex.compile(r"[\p{L}\p{M}\p{N}_]+(?:[.'’][\p{L}\p{M}\p{N}_]+)*")
VOCAB = regex.compile(r"[\p{L}\p{M}\p{Nd}_]+")
STRIP = regex.compile(r"[\p{P}\p{S}0-9]")
NOISE = regex.compile(r"[^a-zA-Z\d\s]+")
OUTER = regex.compile(r"^[\p{White_Space}]+|[\p{White_Space}]+$")
H1 = regex.compile(r"(?is)<h1(\s[^>]*)?>(.*?)</h1\s*>")


def rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def decode(content: bytes):
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text[1:] if text.startswith("﻿") else text


def latest_fetches(fetches: list[dict]) -> dict[int, dict]:
    best: dict[int, dict] = {}
    for r in fetches:
        if r["http_status"] != 200 or r["content"] is None:
            continue
        cur = best.get(r["book_id"])
        if cur is None or (r["fetched_at"], r["fetch_id"]) > (cur["fetched_at"], cur["fetch_id"]):
            best[r["book_id"]] = r
    return best


def docs(fetches: list[dict]) -> dict[int, str]:
    out = {}
    for book, r in latest_fetches(fetches).items():
        text = decode(r["content"])
        if text is not None:
            out[book] = text
    return out


def lines_of(text: str) -> list[str]:
    parts = EOL.split(text)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts


def title_of(html: str, itemprop="name"):
    for m in H1.finditer(html):
        attrs = m.group(1) or ""
        if itemprop is not None and not regex.search(
                r"\bitemprop\s*=\s*[\"']" + regex.escape(itemprop) + r"[\"']", attrs):
            continue
        text = regex.sub(r"<[^>]*>", "", m.group(2))
        for ent, ch in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                        ("&amp;", "&")]:
            text = text.replace(ent, ch)
        text = OUTER.sub("", text)
        return text or None
    return None


def slug_of(title: str) -> str:
    return regex.sub(r"[^A-Za-z0-9^]", "_", title) + ".txt"


def book_ingest(fetches, pages) -> dict[str, dict]:
    latest_page = {}
    for p in pages:
        cur = latest_page.get(p["book_id"])
        if cur is None or (p["fetched_at"], _neg(p["html"])) > (cur["fetched_at"], _neg(cur["html"])):
            latest_page[p["book_id"]] = p
    out: dict[str, dict] = {}
    for book, r in latest_fetches(fetches).items():
        text = decode(r["content"])
        if not text or book not in latest_page:
            continue
        title = title_of(latest_page[book]["html"])
        if title is None:
            continue
        slug = slug_of(title)
        if slug not in out or out[slug]["book_id"] < book:
            out[slug] = dict(slug=slug, book_id=book, fetch_id=r["fetch_id"], title=title,
                             text=text)
    return out


class _neg(str):
    """A string that sorts in reverse, so that max() picks the smallest."""

    def __lt__(self, other):
        return str.__gt__(self, other)

    def __gt__(self, other):
        return str.__lt__(self, other)


def vocabulary(lexicon: list[dict]) -> set[str]:
    words = set()
    for r in lexicon:
        if r["line"] is not None:
            words.update(VOCAB.findall(r["line"].lower()))
    return words


def postings(corpus: dict[int, str], vocab: set[str] | None = None) -> dict:
    """(term, doc) -> dict(n, doc_len, tf, idf, tfidf, first_line, rank)."""
    n_docs = len(corpus)
    pairs = {}
    for doc, text in corpus.items():
        doc_len = len(ASCII.findall(text.lower()))
        for no, line in enumerate(lines_of(text), 1):
            for t in ASCII.findall(line.lower()):
                e = pairs.setdefault((t, doc), dict(n=0, doc_len=doc_len, first_line=no))
                e["n"] += 1
    by_term = defaultdict(list)
    for (t, doc), e in pairs.items():
        e["tf"] = e["n"] / e["doc_len"]
        by_term[t].append((doc, e))
    for t, lst in by_term.items():
        df = len(lst)
        idf = math.log10(n_docs / df)
        lst.sort(key=lambda x: (-x[1]["tf"], x[0]))
        for rank, (doc, e) in enumerate(lst, 1):
            e.update(idf=idf, tfidf=e["tf"] * idf, rank=rank, df=df)
    if vocab is not None:
        pairs = {k: v for k, v in pairs.items() if k[0] in vocab}
    return pairs


_letters = cache(Counter)
_suggested: dict[tuple, list] = {}


def ratio(a: str, b: str) -> float:
    ca, cb = _letters(a), _letters(b)
    m = sum(min(v, cb[c]) for c, v in ca.items())
    return 2.0 * m / (len(a) + len(b))


def suggest(term: str, vocab_sorted: list[str], k: int = 3) -> list[tuple[str, float]]:
    key = term, k, hash(tuple(vocab_sorted))
    if key not in _suggested:
        scored = ((w, ratio(term, w)) for w in vocab_sorted)
        _suggested[key] = heapq.nsmallest(k, (x for x in scored if x[1] > 0), key=lambda x: (-x[1], x[0]))
    return _suggested[key]


def normalized(query):
    if query is None:
        return None
    return OUTER.sub("", query).lower()


def searches(log: list[dict]) -> dict[int, dict]:
    out = {}
    for r in log:
        out.setdefault(r["query_id"], r)
    return out


def search(log, corpus, vocab, keep_unmatched=False):
    """(rows, report) of the batch search."""
    post = postings(corpus, vocab)
    by_term = defaultdict(list)
    for (t, doc), e in post.items():
        by_term[t].append((doc, e))
    vs = sorted(vocab)
    resolved_cache = {}
    line_cache = {doc: lines_of(text) for doc, text in corpus.items()}
    hit_cache = {}

    def hits_of(term):
        if term in hit_cache:
            return hit_cache[term]
        out = []
        for doc, e in sorted(by_term.get(term, []), key=lambda x: (-x[1]["tf"], x[0])):
            line = line_cache[doc][e["first_line"] - 1]
            words = NOISE.sub("", line).split()
            snippet = None
            if term in words:
                i = words.index(term)
                snippet = " ".join(words[:i] + ["<mark>", term, "</mark>"] + words[i + 1:])
            if snippet is not None or keep_unmatched:
                out.append((doc, e["tfidf"], e["first_line"], snippet))
        hit_cache[term] = out
        return out

    rows, report = [], {}
    for qid, r in searches(log).items():
        term = normalized(r["query"])
        if term is None or not 1 <= len(term) <= 200:
            report[qid] = (None, "invalid", 0, None, None)
            continue
        if term in vocab:
            resolved, alts, corrected = term, [], False
        else:
            if term not in resolved_cache:
                resolved_cache[term] = suggest(term, vs)
            s = resolved_cache[term]
            resolved = s[0][0] if s else None
            alts = [w for w, _ in s[1:]]
            corrected = resolved is not None
        hits = hits_of(resolved) if resolved is not None else []
        for no, (doc, tfidf, line_no, snippet) in enumerate(hits, 1):
            rows.append((qid, resolved, no, doc, tfidf, line_no, snippet))
        n_hits = sum(1 for h in hits if h[3] is not None)
        status = "corrected" if corrected else ("found" if n_hits else "no_match")
        alts = alts + [None, None]
        report[qid] = (resolved, status, n_hits, alts[0] if corrected else None,
                       alts[1] if corrected else None)
    return rows, report


def bm25(corpus: dict[int, str], k1=1.2, b=0.75) -> dict:
    counts, lengths = {}, {}
    for doc, text in corpus.items():
        words = WORD.findall(text.lower())
        lengths[doc] = len(words)
        for w in words:
            counts[(w, doc)] = counts.get((w, doc), 0) + 1
    nonempty = [v for v in lengths.values() if v > 0]
    n, avgdl = len(nonempty), sum(nonempty) / len(nonempty)
    df = Counter(t for t, _ in counts)
    out = {}
    for (t, doc), c in counts.items():
        idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
        out[(t, doc)] = idf * c / (c + k1 * (1 - b + b * lengths[doc] / avgdl))
    return out


def top(scores: dict[int, float], k=20):
    ranked = sorted(((round(s, 9), d) for d, s in scores.items()), key=lambda x: (-x[0], x[1]))
    return [(i, d, s) for i, (s, d) in enumerate(ranked[:k], 1)]


def phrase_count(words: list[str], phrase: list[str]) -> int:
    k = len(phrase)
    return sum(1 for p in range(len(words) - k + 1) if words[p:p + k] == phrase)


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def boolean(clauses: list[dict], scores: dict, k=20) -> set:
    seen, norm = set(), defaultdict(list)
    for c in clauses:
        key = (c["query_id"], c["term"], c["occur"], c["boost"])
        if key in seen:
            continue
        seen.add(key)
        occur = (c["occur"] or "").lower()
        if occur not in ("must", "should", "must_not") or c["term"] is None:
            continue
        boost = 1.0 if c["boost"] is None else c["boost"]
        norm[c["query_id"]].append((OUTER.sub("", c["term"]).lower(), occur, boost))
    by_term = defaultdict(dict)
    for (t, d), s in scores.items():
        by_term[t][d] = s
    out = set()
    for qid, cl in norm.items():
        must = {t for t, o, _ in cl if o == "must"}
        docs = set().union(*[by_term[t].keys() for t, o, _ in cl]) if cl else set()
        acc = {}
        for d in docs:
            if not all(d in by_term[t] for t in must):
                continue
            if any(d in by_term[t] for t, o, _ in cl if o == "must_not"):
                continue
            held = [(t, b) for t, o, b in cl if o != "must_not" and d in by_term[t]]
            if held:
                acc[d] = sum(b * by_term[t][d] for t, b in held)
        for rank, d, s in top(acc, k):
            out.add((qid, rank, d))
    return out
