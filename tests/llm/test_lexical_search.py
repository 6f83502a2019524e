"""The ranked search against scoring every document, on small texts made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from cablake.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    split = [(doc_id, _terms(text)) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    holding = Counter(term for _, t in split for term in set(t))
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, words in split:
            times = Counter(words)
            length = 100 - 75 + 75 * len(words) * n_docs // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * times[t] // (1000 * times[t] + 8 * length))
                for t in _terms(text)
            )
            scored.append((-score, doc_id))
        out += [(item_id, rank + 1, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scored)[:k]) if s < 0]
    return out


def _corpus() -> tuple[list[tuple], list[tuple]]:
    draw = random.Random(4)
    words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(3000)] + ["Été", "ÉTÉ", "x\x85y", "A_b", "don't"] * 9
    docs = [(k * 7 + 1, " ".join(draw.choices(words, k=draw.choice([0, 1, 5, 30, 200])))) for k in range(700)]
    docs += [(10_000 + k, docs[50][1] + " w1") for k in range(30)] + [(5, None), (6, ""), (8, "., -")]
    items = [(k, " ".join(draw.choices(words, k=draw.choice([1, 6, 40])))) for k in range(90)]
    return docs, items + [(95, docs[50][1] * 2), (96, ""), (97, None), (98, "unseen")]


def test_best_documents_match_scoring_all(spark, monkeypatch):
    docs, items = _corpus()
    expected = _expected(docs, items, 10)
    frames = [spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string")]
    for size in (lexical_search.GROUP_BYTES, 5000):
        monkeypatch.setattr(lexical_search, "GROUP_BYTES", size)
        monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 100)
        assert sorted(map(tuple, lexical_search.best_documents(*frames).collect())) == expected


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(2, "a b"), (2, "a b"), (None, "a b"), (3, "c"), (4, "d")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "a"), (None, "C"), (7, None)], "item_id long, text string")
    found = [(r.item_id, r["rank"], r.doc_id) for r in lexical_search.best_documents(docs, items).collect()]
    assert sorted(found, key=str) == [(1, 1, 2), (1, 2, 2), (1, 3, None), (None, 1, 3)]
    assert lexical_search.best_documents(docs.limit(0), items).count() == 0
    assert lexical_search.best_documents(docs, items.limit(0)).count() == 0
