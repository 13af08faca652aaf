"""Groups of equal texts against a plain dictionary."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from shopframe.llm import exact_duplicates as exact

BLANKS = str.maketrans("", "", " \t\n\x0b\x0c\r")


def squeezed(text):
    return (text or "").translate(BLANKS)


@pytest.fixture(scope="module")
def rows(documents, odd_texts):
    """A third of the rows share one text, in two spellings; others are single or in small groups."""
    texts = [(i, "hot text" if i % 2 else "hot  text") for i in range(100, 200)]
    texts += [(i, f"text {i // 3}" + " " * (i % 2)) for i in range(200, 350)]
    return documents([*odd_texts, *texts, (7, "a b"), (8, "ab"), (9, "a b")]), [*odd_texts, *texts, (7, "a b"), (8, "ab"), (9, "a b")]


@pytest.mark.parametrize("counters", [exact.COUNTERS, 8])
def test_groups(rows, counters):
    docs, texts = rows
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[squeezed(text)].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    found = exact.mark_duplicates(docs.repartition(4), counters=counters).collect()
    assert len(found) == len(texts)
    kept = defaultdict(int)
    for r in found:
        group, mark = groups[squeezed(r.text)], r._duplicate
        assert mark.keep_id == min(group)[3] and mark.group_size == len(group)
        assert mark.text_sha256 == hashlib.sha256(squeezed(r.text).encode()).hexdigest()
        assert not mark.kept or r.doc_id == mark.keep_id
        kept[squeezed(r.text)] += mark.kept
    assert set(kept.values()) == {1} and len(kept) == len(groups)


def test_rows_that_stay_keep_their_columns(rows):
    docs, texts = rows
    left = exact.drop_duplicates(docs)
    assert left.schema == docs.schema
    assert left.count() == len({squeezed(text) for _, text in texts})
    assert exact.drop_duplicates(docs.limit(0)).count() == 0
    named = docs.withColumnsRenamed({"lang": "digest", "source": "winner", "n_chars": "place"})
    assert exact.drop_duplicates(named).columns == named.columns


def test_frequent_texts_are_settled_without_a_shuffle_of_their_rows(rows):
    docs, _ = rows
    digests = docs.select(exact.text_digest("text").alias("digest"), "doc_id")
    found = exact.frequent_winners(digests, digests.doc_id, 16).collect()
    assert {(r.winner, r.copies) for r in found} >= {(100, 100)} and len(found) <= 16
