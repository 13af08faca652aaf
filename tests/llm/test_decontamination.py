"""Benchmark passages in documents against a search of every window."""

from __future__ import annotations

import re

from shopframe.llm import decontamination

from tests.llm.conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(texts, items):
    out = []
    for doc_id, text in texts:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            wanted = words(item)
            size = min(10, len(wanted))
            windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for i in range(len(own) - size + 1) if size else ():
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(out, key=repr)


def test_hits_equal_a_full_search(spark, documents, odd_texts):
    long_item, other = prose(1, 40), prose(2, 12)
    items = [(7, " ".join(long_item)), (8, " ".join(other)), (9, "Two Words"), (10, None), (11, "..."), (12, " ".join(long_item[:25])), (13, "été")]
    texts = [*odd_texts, (20, " ".join(prose(3, 30) + long_item[5:20] + prose(4, 30))), (21, "x, ".join(long_item)), (22, ", ".join(long_item).upper()),
             (23, " ".join(long_item[:9])), (24, "Here are two  words; and ÉTÉ été."), (25, " ".join(other + other)), (25, " ".join(other + other))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_hits(documents(texts), benchmark)
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()), key=repr)
    assert got == search(texts, items)
    clean = decontamination.drop_contaminated(documents(texts), benchmark)
    assert clean.count() == sum(not hit for _, _, hit, _ in got)


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_hits(documents({1: "a b"}), nothing).first().contaminated is False
    assert decontamination.benchmark_hits(documents([]), nothing).count() == 0
