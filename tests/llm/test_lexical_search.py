from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tests.llm.corpus import documents, texts
from txnrisk.llm import lexical_search
from txnrisk.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(ASCII_LOWER))


def brute_force(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for query, text in queries:
        scored = []
        for i, c in counts:
            m = 75 + 25 * c.total() * n_docs // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, i is not None, i or 0))
        out += [(query, rank, i if known else None, -s) for rank, (s, known, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=lambda r: (r[0] or -1, r[1]))


@pytest.mark.parametrize("query_bytes", [10**6, 1500])
def test_search_ranks_as_a_comparison_with_every_document(spark, monkeypatch, query_bytes):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    corpus = [*texts(), "W1 w2-w3_w4 É é", "ÉCOLE école", "w1\x7fw1"]
    queries = [*enumerate([corpus[0], corpus[3], "w1 w1 w2 W399", "É école", "tie", "unheard of", "", None, corpus[-7]]), (None, "one")]
    docs = documents(spark, corpus, copies=2)
    docs = docs.union(docs.limit(1).selectExpr("cast(null as long)", "'tie w1'", "source", "shard", "size", "n_words"))
    found = search(docs, spark.createDataFrame(queries, "item_id long, text string"), top=7)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: (r[0] or -1, r[1])) == brute_force(rows, queries, 7)


def test_empty_tables(spark):
    docs, queries = documents(spark, ["a b", None]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs, queries.limit(0)).count() == 0
    assert search(docs.limit(0), queries).count() == 0
    assert search(docs, queries).columns == ["item_id", "rank", "doc_id", "score"]
