"""Source targets against repeated resharing, and copies near them."""

from __future__ import annotations

from collections import defaultdict

from shopframe.llm import mixing


def reshared(sizes):
    """Share by weight, stop full sources and share their excess again until none is above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    full, whole = set(), sum(sizes.values())
    while True:
        left = whole - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: 3.0 * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        over = {s for s in order if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


def rows(spark):
    texts = [(i, " ".join(["w"] * (1 + i % 37)), source) for i in range(3000)
             for source in [("big", "big", "big", "b", "é", None, "tiny" if i % 300 == 6 else "c")[i % 7]]]
    texts += [(9000, None, "empty"), (9001, "  ", "empty"), (None, "x y", "c"), (5, "same id", "b"), (5, "same id", "b")]
    return spark.createDataFrame(texts, "doc_id long, text string, source string")


def test_targets_and_copies(spark):
    docs = rows(spark)
    found = mixing.mixed_documents(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        assert r._mix.size == len((r.text or "").split())
        assert 0 <= r._mix.copies <= 3
        sizes[r.source] += r._mix.size
        taken[r.source] += r._mix.size * r._mix.copies
    want = reshared(sizes)
    for r in found:
        assert r._mix.source_size == sizes[r.source] and abs(r._mix.target - want[r.source]) < 1e-6
    assert all(abs(taken[s] - want[s]) <= max(40, 0.02 * want[s]) for s in sizes)
    again = mixing.mixed_documents(docs.repartition(7)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))


def test_repeated_rows_keep_their_columns(spark):
    docs = rows(spark)
    copies = sum(r._mix.copies for r in mixing.mixed_documents(docs).collect())
    mixed = mixing.repeat_to_weights(docs)
    assert mixed.columns == docs.columns and mixed.count() == copies
    assert mixing.repeat_to_weights(docs.limit(0)).count() == 0


def test_columns_with_clashing_names_stay_as_they_are(spark):
    names = ["_size", "_mix", "_tie", "_group", "_source", "__taken"]
    docs = rows(spark).selectExpr("*", *(f"'own' AS {name}" for name in names))
    mixed = mixing.repeat_to_weights(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.select(*names).distinct().collect()} == {("own",) * len(names)}
