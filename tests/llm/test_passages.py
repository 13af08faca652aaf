"""Shared passages against a comparison of all 50-word windows."""

from __future__ import annotations

from collections import defaultdict

from shopframe.llm import repeated_passages

from tests.llm.conftest import prose


def shared(texts, size=50):
    seen = defaultdict(set)
    for i, words in texts.items():
        for at in range(len(words) - size + 1):
            seen[tuple(words[at:at + size])].add(i)
    spans = defaultdict(list)
    for i, words in texts.items():
        for at in range(len(words) - size + 1):
            if len(seen[tuple(words[at:at + size])]) > 1:
                if spans[i] and at <= spans[i][-1][1]:
                    spans[i][-1] = (spans[i][-1][0], at + size)
                else:
                    spans[i].append((at, at + size))
    return {(i, a, b) for i, s in spans.items() for a, b in s}


def test_passages_equal_all_shared_windows(spark, documents, odd_texts):
    passage, second = prose(1, 64), prose(2, 50)
    texts = {10: prose(10, 200) + passage + prose(11, 90), 11: passage + prose(12, 300), 12: prose(13, 400) + second, 13: second,
             14: prose(14, 100) + passage[:49] + prose(15, 30), 15: prose(16, 500), 16: second[:20] + prose(17, 80), 17: ["again"] * 300,
             18: prose(10, 200)}
    rows = [*odd_texts, *((i, " ".join(w)) for i, w in texts.items())]
    found = repeated_passages.repeated_passages(spark, documents(rows))
    assert {(r.doc_id, r.start_word, r.end_word) for r in found.collect()} == shared(texts)
    assert repeated_passages.repeated_passages(spark, documents([])).count() == 0


def test_passages_within_a_large_group_of_notices(spark, documents):
    """Notices of a name, 48 fixed words and a date: only those with the same name and date share 50 words."""
    fixed = prose(3, 48)
    texts = {i: prose(3000 + i, 20) + [f"name{i % 40}"] + fixed + [f"date{i // 40}"] + prose(6000 + i, 20) for i in range(1600)}
    for i in range(0, 1600, 40):
        texts[2000 + i] = prose(9000 + i, 20) + texts[i + i // 40][20:70] + prose(12000 + i, 20)
    found = repeated_passages.repeated_passages(spark, documents({i: " ".join(w) for i, w in texts.items()}))
    assert {(r.doc_id, r.start_word, r.end_word) for r in found.collect()} == shared(texts)


def test_documents_that_repeat_their_own_passage(spark, documents):
    """One document holds a passage twice, the second time without its first words; another holds it once."""
    texts = {}
    for pair in range(60):
        passage = prose(20_000 + pair, 50 + pair % 2)
        texts[2 * pair] = prose(30_000 + pair, 30) + passage + prose(40_000 + pair, 25) + passage[1:] + prose(50_000 + pair, 10)
        texts[2 * pair + 1] = prose(60_000 + pair, 15) + passage + prose(70_000 + pair, 40)
    found = repeated_passages.repeated_passages(spark, documents({i: " ".join(w) for i, w in texts.items()}))
    assert {(r.doc_id, r.start_word, r.end_word) for r in found.collect()} == shared(texts)
