"""Repeated passages against a plain search, on small texts made up here."""

from __future__ import annotations

import random
import re

import numpy as np

from cablake.llm import substring_dedup


def _expected(docs: list[tuple[int, str | None]], window: int) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - window + 1):
            if tuple(words[k : k + window]) in seen:
                gone.update(range(k, k + window))
            seen.add(tuple(words[k : k + window]))
        out[doc_id] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def _corpus() -> list[tuple[int, str | None]]:
    draw = random.Random(11)
    words = [f"w{k}" for k in range(60)] + ["Ünï", "\xa0x", "a\x1cb"]
    passage = " ".join(draw.choices(words, k=50))
    docs: list[tuple[int, str | None]] = []
    for k in range(120):
        text = " ".join(draw.choices(words, k=draw.choice([0, 3, 19, 20, 21, 90])))
        if k % 3 == 0:
            text += " " + passage + "\n" + " ".join(draw.choices(words, k=7))
        docs.append((draw.randrange(10**9) * 1000 + k, text))
    docs += [(1, "a " * 300), (2, None), (3, ""), (4, " \t\n"), (5, "a " * 25 + "b"), (6, docs[9][1]), (7, docs[9][1])]
    return docs


def test_repeats_match_a_plain_search(spark, monkeypatch):
    docs = _corpus()
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, n_words string").repartition(5)
    for small_groups in (False, True):
        if small_groups:
            # Many groups, and sequences of the shared passage that count as frequent.
            monkeypatch.setattr(substring_dedup, "GROUP_BYTES", 700)
            monkeypatch.setattr(substring_dedup, "SAMPLED", 2)
        found = substring_dedup.remove_repeats(frame, window=20).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == _expected(docs, 20)
    assert found[0].__fields__ == ["doc_id", "text", "n_words", "n_removed"]


def test_repeated_and_missing_ids(spark):
    one, other = (" ".join(f"{c}{k}" for k in range(30)) for c in "ab")
    rows = [(1, one), (1, one), (1, other), (2, other + " tail"), (None, one), (None, "short")]
    found = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 9, r.n_words, r.n_removed, r.text) for r in found)) == [
        (1, 30, 0, one), (1, 30, 0, one), (1, 30, 0, other), (2, 31, 30, "tail"), (9, 1, 0, "short"), (9, 30, 30, "")
    ]
    assert substring_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sequence_hashes_depend_on_words_and_order():
    words = np.array([3, 5, 7, 3, 5, 7, 5, 3], np.uint64)
    found = substring_dedup.sequence_hashes(words, 3, 0x9E3779B97F4A7C15)
    assert len(found) == 6 and found[0] == found[3] and len(set(found.tolist())) == 5
