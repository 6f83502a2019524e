"""Embedding and SimHash groups against brute force, on small rows made up here."""

from __future__ import annotations

import numpy as np
import pandas as pd

from cablake.llm import embedding_dedup, simhash_dedup
from cablake.llm.components import connected_components
from cablake.llm.workspace import Workspace


def _components(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test"))
    assert dict(map(tuple, found.collect())) == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 160)}


def test_embeddings_match_brute_force_for_any_cells(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    near = [c + rng.normal(size=8) * s for c in centres for s in (0, 0.02, 0.1, 0.15, 0.2, 0.25) for _ in range(6)]
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], []]
    vectors = [[float(x) for x in v] for v in near] + odd
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    units = np.array(near) / np.linalg.norm(near, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    root = _components(list(range(len(vectors))), list(zip(*np.nonzero(linked))))
    expected = {k: (int(linked[k].sum()) if k < len(near) else 0, root[k]) for k in root}
    for cell_rows in (20, 10_000):
        found = embedding_dedup.near_duplicates(frame, cell_rows=cell_rows, fit_rows=200).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert embedding_dedup.near_duplicates(frame.limit(0)).count() == 0
    assert embedding_dedup.near_duplicates(frame.where("embedding IS NULL")).count() == 1


def test_embeddings_of_every_length_are_compared(spark):
    vectors = [[1.0, 0.0], [1.0, 0.01], [0.0, 1.0], [1.0, 0.0, 0.0], [1.0, 0.0, 0.01], [0.0, 1.0, 1.0, 1.0], [0.0, 1.0, 1.0, 1.0], [1.0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(frame).collect()}
    assert found == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (1, 5), 6: (1, 5), 7: (0, 7)}


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(3)
    prints = rng.integers(-(2**63), 2**63 - 1, 300)
    changed = prints.copy()
    for _ in range(4):
        changed ^= np.left_shift(np.int64(1), rng.integers(0, 64, 300))
    keys = [pd.DataFrame(dict(zip(("key", "print"), simhash_dedup.fingerprint_keys(p)))) for p in (prints, changed)]
    of = dict(zip(changed, prints))
    shared = keys[0].merge(keys[1].assign(print=keys[1]["print"].map(of)), on=["key", "print"])
    assert set(shared["print"]) == set(prints)


def test_simhash_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    words = [f"w{k}" for k in range(500)]
    texts: list[str | None] = []
    for _ in range(40):
        base = rng.choice(words, 150)
        for changes in (0, 0, 1, 2, 4):
            text = base.copy()
            text[rng.integers(0, 150, changes)] = "new"
            texts.append(" ".join(text))
    texts += [None, "", " \n\t", "one", "ONE", "One two  three", "one\ttwo three", "É é"]
    frame = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    prints = [simhash_dedup.fingerprint(t, 4) for t in texts]
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if ((prints[a] ^ prints[b]) % 2**64).bit_count() <= 4]
    root = _components(list(range(len(texts))), pairs)
    found = simhash_dedup.near_duplicates(frame).collect()
    assert len(found) == len(texts) + 1 and {r.doc_id: r.component_id for r in found} == root
    assert {r.fingerprint for r in found if r.doc_id in (200, 201, 202)} == {"0" * 16}
    kept = simhash_dedup.drop_near_duplicates(frame.selectExpr("*", "1 AS fingerprint")).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(root.values())) and kept[0].fingerprint == 1
    assert simhash_dedup.near_duplicates(frame.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = ("\n".join(f"{x}{k} {x}" for k in range(40)) for x in "abcd")
    rows = [(1, a), (5, a), (5, b), (5, b), (None, b), (None, c), (None, c), (None, d), (None, None)]
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(
        f"Row(doc_id={i}, text={t!r})" for i, t in [(1, a), (5, b), (None, c), (None, d), (None, None)]
    )


def test_busy_keys_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "GROUP_ROWS", 2)
    prints = [0b1 << k for k in range(20)] + [(0b1 << k) | (0b111 << 40) for k in range(20)]
    links = simhash_dedup._links(spark.createDataFrame([(p,) for p in prints], "print long"), Workspace(spark, "test"))
    groups = {r.component for r in connected_components(links, Workspace(spark, "test")).collect()}
    assert groups == {1}
