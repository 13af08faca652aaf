"""Near-duplicate classes against exact similarities of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from shopframe.llm import near_duplicates
from shopframe.llm.bagminhash import signatures

from tests.llm.conftest import prose


def similarity(a: list[str], b: list[str]) -> float:
    bags = [Counter(tuple(x[i:i + 5]) for i in range(len(x) - 4)) for x in (a, b)]
    common = sum((bags[0] & bags[1]).values())
    return common / (sum(bags[0].values()) + sum(bags[1].values()) - common)


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(3)
    element = draw.integers(0, 2**63, 300).astype(np.uint64)
    left, right = draw.integers(1, 9, 300).astype(float), draw.integers(1, 9, 300).astype(float)
    found = signatures(np.repeat([0, 1], 300), np.tile(element, 2), np.concatenate([left, right]), 2, 4000)
    assert abs((found[0] == found[1]).mean() - np.minimum(left, right).sum() / np.maximum(left, right).sum()) < 0.03


def test_classes_are_the_components_of_similar_pairs(spark, documents):
    draw, texts = random.Random(5), {}
    for group in range(12):
        base = prose(group, 300)
        for copy in range(6):
            words = list(base)
            for place in draw.sample(range(300), copy * 3):
                words[place] = "changed"
            texts[group * 10 + copy] = words
    texts[500] = texts[0][:150] + prose(99, 150)
    parent = {i: i for i in texts}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in texts:
        for b in texts:
            if a < b and similarity(texts[a], texts[b]) >= 0.8:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = near_duplicates.duplicate_classes(spark, documents({i: " ".join(w) for i, w in texts.items()}))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: root(i) for i in texts}


def test_pairs_within_a_large_group_on_one_template(spark, documents):
    """Pages on one template are 0.78 similar; some pairs share a little more and are 0.81 similar."""
    template = prose(1000, 263)
    texts = {i: template + prose(2000 + i, 37) for i in range(600)}
    for i in range(0, 80, 2):
        texts[i + 1] = texts[i][:269] + texts[i + 1][269:]
    assert similarity(texts[0], texts[1]) >= 0.8 > similarity(texts[0], texts[2])
    found = near_duplicates.duplicate_classes(spark, documents({i: " ".join(w) for i, w in texts.items()}))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i - i % 2 if i < 80 else i for i in texts}


def test_odd_rows(spark, documents, odd_texts):
    docs = documents(odd_texts)
    found = near_duplicates.duplicate_classes(spark, docs)
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in found.collect()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (5, 5), (6, 6)]
    kept = near_duplicates.keep_one_per_class(spark, docs)
    assert kept.columns == docs.columns and kept.count() == 7
    assert near_duplicates.duplicate_classes(spark, docs.limit(0)).count() == 0
