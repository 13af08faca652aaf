"""Held-out accuracy of language identification on two made-up languages, and odd rows."""

from __future__ import annotations

import random

from shopframe.llm import language_id

SOUNDS = {"aa": "ka lo mi tu re no sa vi".split(), "bb": "schr öß pfl ung ach tz ein ür".split()}


def text(lang, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SOUNDS[lang], k=3)) for _ in range(draw.randint(3, 60)))


def test_held_out_accuracy(spark):
    rows = [(i, text(lang, i), lang) for i in range(600) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where(~language_id.held_out()))
    found = language_id.with_language(docs.where(language_id.held_out()), model).collect()
    assert len(found) > 80 and all(0 <= r._lang_score <= 1 for r in found)
    assert sum(r.lang == r._lang_pred for r in found) / len(found) > 0.98


def test_copies_do_not_displace_other_texts(spark):
    rows = [(text(lang, i), lang) for i in range(60) for lang in ("aa", "bb")] + [(text("bb", 99), "bb")] * 20_000
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=20)
    assert model.languages == ["aa", "bb"]


def test_texts_without_letters_are_undetermined(spark, documents, odd_texts):
    rows = documents([*odd_texts, (50, "12 34"), (51, "Ж")])
    found = language_id.with_language(rows, language_id.train(rows))
    assert found.columns == [*rows.columns, "_lang_pred", "_lang_score"]
    assert {r.doc_id for r in found.collect() if r._lang_pred == "und"} == {1, 2, 3, 4, 50}
    assert language_id.drop_unknown_languages(rows).columns == rows.columns
    nothing = language_id.with_language(rows, language_id.train(rows.limit(0))).collect()
    assert {r._lang_pred for r in nothing} == {"und"}


def test_every_labelled_language_is_learned(spark):
    """150 made-up languages, each written with its own syllables."""
    draw = random.Random(5)
    sounds = {f"l{i:03}": ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(6)] for i in range(150)}
    rows = [(" ".join(draw.choices(parts, k=12)), lang) for lang, parts in sounds.items() for _ in range(6)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.train(docs)
    assert model.languages == sorted(sounds)
    found = language_id.with_language(docs, model).collect()
    assert sum(r.lang == r._lang_pred for r in found) / len(found) > 0.95
