"""URL filters and quality rules on made-up rows against plain Python."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from shopframe.llm import distribution_rules, url_filters

from tests.llm.conftest import prose


def test_url_verdicts(spark):
    urls = {1: "http://news.org/x", 2: "https://a.EXAMPLE.org/es/1", 3: "https://example.org/en/12?q#f", 4: "http://x.com/de/", 5: "http://x.com/fr/",
            6: "http://bad.net/a/?utm_source=feed&b=2&a=1#top", 7: "http://good.net/a", 8: None, 9: "no host", 10: "http://notexample.org", 11: "http://x.com?://y/de/"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    listed = spark.createDataFrame([("https://www.BAD.net/a?a=1&b=2",), ("http://news.org/x",), (None,)], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_urls(pages, listed).collect()}
    assert got == {1: ("news.org", "/x", "org/", "allow"), 2: ("a.example.org", "/es/1", "example.org/es/", "block"),
                   3: ("example.org", "/en/12", "example.org/en/1", "block"), 4: ("x.com", "/de/", "com/de/", "block"),
                   5: ("x.com", "/fr/", "com/fr/", "allow"), 6: ("bad.net", "/a/", None, "block"), 7: ("good.net", "/a", None, "allow"),
                   8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("notexample.org", "", None, "allow"), 11: ("x.com", "", None, "allow")}


def test_list_membership_is_exact(spark):
    rows, listed = spark.range(20_000).select(F.col("id").cast("string").alias("key")), spark.range(0, 20_000, 7).select(F.col("id").cast("string").alias("key"))
    found = url_filters.in_list(rows.unionByName(rows.where("key = '7'")), "key", listed, "key")
    assert found.where("_listed != (int(key) % 7 = 0)").count() == 0 and found.count() == 20_001
    assert url_filters.in_list(rows, "key", listed.limit(0), "key").where("_listed").count() == 0


def base_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_verdicts(spark, documents, odd_texts):
    common = "the of and to in is that was with on".split()
    clean = [" ".join(w for pair in zip(prose(i, 150), common * 15) for w in pair) for i in range(40)]
    texts = [*odd_texts, *enumerate(clean, 100), (200, clean[0].upper().replace(" ", "!! ")), (201, " ".join(["again"] * 90)), (202, "a b c d e f\nx\na b c d e f\n\n \n")]
    got = distribution_rules.judge_documents(spark, documents(texts)).collect()
    measured = sorted((r.doc_id or 0, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got)
    assert measured == sorted((i or 0, *base_counts(t)) for i, t in texts)
    kept = {r.doc_id: r.kept for r in got}
    assert all(kept[i] for i in range(100, 140)) and not any(kept[i] for i in (1, 2, 200, 201))
    assert distribution_rules.judge_documents(spark, documents([])).count() == 0


def test_other_languages_have_their_own_reference(spark):
    """A made-up language with its own frequent words, labelled as such, is not held against the listed ones."""
    common = "zul vok ner tam psi orr kaj lum".split()
    clean = [(i, " ".join(w for k, word in enumerate(prose(i, 120)) for w in (word, common[(k + i) % 8])), "xx") for i in range(40)]
    odd = [(100, " ".join(["ZUL!!"] * 60 + [f"#{i}" for i in range(200)]), "xx"), (101, None, "xx"), (102, "", "yy")]
    docs = spark.createDataFrame(clean + odd, "doc_id long, text string, lang string")
    assert set(distribution_rules.counted_common_words(docs, "text", "lang")["xx"].split()[:8]) == set(common)
    kept = {r.doc_id: r.kept for r in distribution_rules.judge_documents(spark, docs).collect()}
    assert kept == {i: i < 100 for i in (*range(40), 100, 101, 102)}
