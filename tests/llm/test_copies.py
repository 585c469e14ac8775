"""Components of near copies, against every pair of texts."""

import random

import numpy as np
import pytest

from hirestar.llm import copies, near_duplicates
from tests.llm.test_text_operators import docs, prose


def shingles_by_hand(text):
    own = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(own[i:i + 5]) for i in range(max(len(own) - 5, 0) + 1)} if own else set()


def components_by_hand(texts):
    sets, label = [shingles_by_hand(t) for t in texts], list(range(len(texts)))
    links = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    moved = True
    while moved:
        moved = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                moved = True
    return {(i, len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, label, strict=True))}


@pytest.mark.parametrize("part", [3, 1000])
def test_components_by_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(copies, "PART", part)
    monkeypatch.setattr(near_duplicates, "PART", 2 * part)
    monkeypatch.setattr(copies, "ELEMENTS", 1000)
    rng = random.Random(6)
    texts = [None, "", " \n", "one two", "One  two", "one two", "漢字"]
    for _ in range(8):
        base = prose(rng, 150).split()
        for _ in range(rng.randint(1, 40)):
            own = list(base)
            for _ in range(rng.randint(0, 5)):
                own[rng.randrange(len(own))] = prose(rng, 1)
            texts.append(" ".join(own))
            if rng.random() < 0.1:
                base = own  # a drift, so that links form chains
    texts += texts[10:14] * 3
    found = copies.grouped(docs(spark, texts))
    assert found.columns == ["doc_id", "lang", "row", "text", "n_shingles", "component_id", "kept"]
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found.collect()}
    assert got == components_by_hand(texts)


def test_signatures_estimate_similarity_with_less_variance():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(200):
        pool = rng.integers(0, 1 << 63, 60, np.uint64)
        a, b = copies.signatures([np.unique(pool[:50]), np.unique(pool[10:])])
        errors.append((a == b).mean() - 40 / 60)
    independent = (40 / 60) * (20 / 60) / copies.PLACES
    assert abs(np.mean(errors)) < 0.01
    assert np.var(errors) < 0.9 * independent


def test_rows_without_ids_and_empty_tables(spark):
    assert copies.grouped(docs(spark, [])).count() == 0
    table = spark.createDataFrame([(None, "a b"), (None, "a b"), (4, "x y"), (4, "x y"), (None, "x y"), (None, None)],
                                  "doc_id long, text string")
    found = sorted((r.text or "", r.doc_id or 0, r.component_id or 0, r.kept) for r in copies.grouped(table).collect())
    assert found == [("", 0, 0, True), ("a b", 0, 0, True), ("a b", 0, 0, True),
                     ("x y", 0, 4, False), ("x y", 4, 4, True), ("x y", 4, 4, True)]
