"""The n-gram model: its probabilities add up, and shuffled entries score like those looked up in tasks."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

from shopframe.llm import kneser_ney
from shopframe.session import new_run_dir

WORDS = [f"w{i}" for i in range(30)]


def text(seed, words=60):
    draw = random.Random(seed)
    return " ".join(draw.choices(WORDS, [1 / (i + 1) for i in range(30)], k=words))


def test_probabilities_add_up(spark, documents):
    trusted = documents({i: text(i) for i in range(80)})
    entries, unknown = kneser_ney.train(spark, trusted, new_run_dir(spark, "model-test"))
    heads = documents({i: w for i, w in enumerate(WORDS)})
    pairs = documents({i: f"w0 {w}" for i, w in enumerate(WORDS)})
    score = lambda rows: [-r.n_words * math.log(r.perplexity) for r in kneser_ney.perplexities(spark, rows, entries, unknown, new_run_dir(spark, "score-test")).collect()]
    alone = sum(math.exp(x) for x in score(heads))
    assert abs(alone + math.exp(unknown) - 1) < 1e-3
    first = score(documents({0: "w0"}))[0]
    assert abs(sum(math.exp(x - first) for x in score(pairs)) - 1) < 0.02


def test_shuffled_entries_score_the_same(spark, documents, odd_texts):
    docs = documents([*odd_texts, *((i, text(i)) for i in range(100, 160))])
    entries, unknown = kneser_ney.train(spark, docs.where("doc_id >= 100"), new_run_dir(spark, "model-test"))
    looked_up, shuffled = ({r.row_key: (r.n_words, r.perplexity and round(r.perplexity, 2)) for r in kneser_ney.perplexities(
        spark, docs, entries, unknown, new_run_dir(spark, "score-test"), frequent_entries=n).collect()} for n in (10_000, 20))
    assert looked_up == shuffled


def test_odd_texts_stand_out(spark, documents, odd_texts):
    docs = documents([*odd_texts, *((i, text(i)) for i in range(100, 180)), (300, " ".join(f"x{i}" for i in range(50)))])
    trusted = spark.createDataFrame([(i,) for i in range(100, 160)] + [(None,)], "doc_id long")
    found = kneser_ney.judge_by_perplexity(spark, docs, trusted)
    kept = {r.doc_id: r.kept for r in found.collect()}
    assert found.count() == docs.count() and not kept[300] and all(kept[i] for i in (1, 2, 5, *range(100, 180)))


def plain_model(texts):
    """Interpolated modified Kneser-Ney probabilities of word pairs, counted one by one."""
    pairs = Counter(pair for t in texts for pair in zip(t.split(), t.split()[1:]))

    def discounts(counts):
        n = Counter(c for c in counts if c <= 4)
        if len(n) < 4:
            return [0.5, 1.0, 1.5]
        share = n[1] / (n[1] + 2 * n[2])
        return [min(max(k - (k + 1) * share * n[k + 1] / n[k], 0.05), k - 0.05) for k in (1, 2, 3)]

    upper, before = discounts(pairs.values()), Counter(b for _, b in pairs)
    lower = discounts(before.values())
    freed = sum(lower[min(n, 3) - 1] for n in before.values())
    unknown = freed / len(pairs) / (len(before) + 1)

    def alone(word):
        return unknown + (before[word] - lower[min(before[word], 3) - 1] if before[word] else 0) / len(pairs)

    def after(first, word):
        counts = [n for (a, _), n in pairs.items() if a == first]
        if not counts:
            return alone(word)
        seen = pairs[first, word]
        rest = sum(upper[min(n, 3) - 1] for n in counts) / sum(counts)
        return (seen - upper[min(seen, 3) - 1] if seen else 0) / sum(counts) + rest * alone(word)

    return lambda words: math.exp(-sum(map(math.log, [alone(words[0]), *map(after, words, words[1:])])) / len(words))


def test_perplexity_equals_a_plain_model(spark, documents):
    trusted = {i: text(i, 25) for i in range(12)} | {20: "once seen words", 21: "once"}
    others = {100 + i: text(50 + i, 9) + " unseen w1 once" for i in range(8)}
    perplexity = plain_model(trusted.values())
    docs = documents(trusted | others)
    entries, unknown = kneser_ney.train(spark, documents(trusted), new_run_dir(spark, "model-test"))
    scores = kneser_ney.perplexities(spark, docs, entries, unknown, new_run_dir(spark, "score-test"), frequent_entries=40)
    found = sorted(r.perplexity for r in scores.collect())
    want = sorted(perplexity(t.split()) for t in (trusted | others).values())
    assert all(abs(a / b - 1) < 1e-4 for a, b in zip(found, want, strict=True))


def test_model_leaves_no_shuffle_files(spark, documents):
    env = spark.sparkContext._jvm.org.apache.spark.SparkEnv
    shuffled = lambda: {name for name in env.get().blockManager().diskBlockManager().getAllBlocks().mkString(" ").split() if name.startswith("shuffle_")}
    docs = documents({i: text(i) for i in range(20)})
    before = shuffled()
    entries, unknown = kneser_ney.train(spark, docs, new_run_dir(spark, "model-test"))
    kneser_ney.perplexities(spark, docs, entries, unknown, new_run_dir(spark, "score-test"), frequent_entries=20)
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled() - before
