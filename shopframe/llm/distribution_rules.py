"""Quality rules for documents: repetition limits and divergence from language references.

Each document's histograms of character classes and of common words are compared with the mean
histograms of its language by Jensen-Shannon distance. Short documents have noisy histograms: the
distance allowed falls with the length, and each comparison needs a minimum length. Everything is column expressions; texts are read once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.columns import blank_separated_words
from shopframe.session import new_run_dir

# Frequent function words of common languages, written as they appear in running text. Those of other languages are counted.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that for it as was with be by on not he at from",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
    "fr": "de la le et les des en un du une que est dans qui par pour au sur pas plus",
}
# Regular expressions for the characters outside each class.
OTHER_CHARACTERS = {
    "lower": r"[^\p{Ll}]+",
    "upper": r"[^\p{Lu}]+",
    "digit": r"[^\p{Nd}]+",
    "blank": r"[^\s]+",
    "full_stop": r"[^.,]+",
    "mark": r"[^!?:;'\"()\-]+",
    "symbol": r"[^#*$%&|<>]+",
}
REPEAT_WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
LEAST_CHARACTERS = 100
LEAST_COMMON_WORDS = 20
# Largest distance of a very long document, and the noise allowed for: it is divided by the root of the length.
MOST_CHARACTER_DISTANCE, CHARACTER_NOISE = 0.12, 3.0
MOST_WORD_DISTANCE, WORD_NOISE = 0.22, 1.0


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words inside windows of consecutive words that occur twice or more in the text."""
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(F.coalesce(F.get(places, k + 1) - p, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(ranked: Column) -> Column:
        twice = F.filter(ranked, lambda x, k: F.coalesce(x["hash"] == F.get(ranked, k - 1)["hash"], F.lit(False))
                         | F.coalesce(x["hash"] == F.get(ranked, k + 1)["hash"], F.lit(False)))
        return _let(F.sort_array(F.transform(twice, lambda x: x["place"])), covered)

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda x, k: F.struct(x.alias("hash"), k.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_let(ranked, repeated))

    def hashed(all_words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(all_words) - window),
                           lambda i: F.xxhash64(*[F.get(all_words, i + k) for k in range(window)]))

    return F.when(F.size(words) < window, F.lit(0)).otherwise(_let(words, lambda w: _let(hashed(w), count))).cast("long")


def counted_common_words(docs: DataFrame, text: str, lang: str, most: int = 20) -> dict[str, str]:
    """The ``most`` frequent words of each language that ``docs`` are labelled with, most frequent first."""
    words = docs.select(F.col(lang).alias("lang"), F.explode(F.transform(blank_separated_words(text), F.lower)).alias("word"))
    ranked = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    found = (words.where(F.col("word").rlike(r"^[\p{L}\p{M}]+$")).groupBy("lang", "word").count()
             .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)
             .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias("words")))
    return {r["lang"]: " ".join(r["words"]) for r in found.collect()}


def document_measures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                      common_words: dict[str, str] = COMMON_WORDS) -> DataFrame:
    """Counts of every document, one row per row: words, symbols, repeated lines and words, and both histograms."""
    every = sorted({w for words in common_words.values() for w in words.split()})
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), content.alias("text"),
                        blank_separated_words(text).alias("words"), lines.alias("lines"))
    classes = F.array(*[F.length(F.regexp_replace("text", other, "")) for other in OTHER_CHARACTERS.values()])
    common = F.filter(F.transform("words", F.lower), lambda w: w.isin(every))
    return split.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"), F.length("text").alias("n_chars"),
        classes.alias("classes"), common.alias("common")
    ).withColumn("n_symbols", F.element_at("classes", -1).cast("long")).withColumn("common", F.create_map(*[
        part for name, words in common_words.items()
        for part in (F.lit(name), F.transform(F.array(*map(F.lit, words.split())), lambda w: F.size(
            F.filter("common", lambda x: x == w))))]))


def _shares(counts: Column) -> Column:
    """Counts as shares of their sum, which must not be 0."""
    return _let(F.aggregate(counts, F.lit(0.0), lambda a, b: a + b), lambda total: F.transform(counts, lambda x: x / total))


def jensen_shannon(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    def part(x: Column, other: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + other))).otherwise(0.0)

    parts = F.zip_with(left, right, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def _word_counts(language: str) -> Column:
    """How often each common word of a language occurs, then the number of all other words."""
    counts = F.col("common")[language]
    return F.concat(counts, F.array(F.greatest(
        F.col("n_words") - F.aggregate(counts, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("int")))


def _base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def language_references(measures: DataFrame, common_words: dict[str, str] = COMMON_WORDS) -> dict[str, tuple[list[float], list[float]]]:
    """Mean character and word histograms of each language, over its documents that pass the base rules.

    There is at most one entry for each language in ``common_words``; each document counts once whatever its length.
    """
    sound = measures.where(~_base_failed() & (F.col("n_words") >= LEAST_COMMON_WORDS) & (F.col("n_chars") >= LEAST_CHARACTERS))
    references = {}
    for language, words in common_words.items():
        sizes = {"characters": len(OTHER_CHARACTERS), "words": len(words.split()) + 1}
        shares = sound.where(F.col("lang") == language).select(_shares(F.col("classes")).alias("characters"),
                                                              _shares(_word_counts(language)).alias("words"))
        mean = shares.agg(*[F.array(*[F.avg(F.col(name)[i]) for i in range(size)]).alias(name)
                            for name, size in sizes.items()]).first()
        if mean["characters"][0] is not None:
            references[language] = (mean["characters"], mean["words"])
    return references


def judge_documents(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    most_character_distance: float = MOST_CHARACTER_DISTANCE,
                    most_word_distance: float = MOST_WORD_DISTANCE) -> DataFrame:
    """Base counts, both distances and the verdict for every row of ``docs``.

    A document is compared with its own language, whose common words are counted if they are not listed here; unlabelled documents are
    compared with the nearest of the listed languages. A distance is null, and does not count against the document, if the document
    is too short for it or there is no reference. Null and empty texts have no words and fail the base rules.
    """
    limits = most_character_distance, most_word_distance
    listed = F.coalesce(F.col(lang).isin(*COMMON_WORDS), F.lit(True))
    judged = _judge(spark, docs.where(listed), doc_id, text, lang, COMMON_WORDS, *limits)
    others = docs.where(~listed)
    if common_words := counted_common_words(others, text, lang):
        return judged.unionByName(_judge(spark, others, doc_id, text, lang, common_words, *limits))
    return judged if others.isEmpty() else judged.unionByName(_judge(spark, others, doc_id, text, lang, COMMON_WORDS, *limits))


def _judge(spark: SparkSession, docs: DataFrame, doc_id: str, text: str, lang: str, common_words: dict[str, str],
           most_character_distance: float, most_word_distance: float) -> DataFrame:
    folder = f"{new_run_dir(spark, 'document-measures')}/measures"
    document_measures(docs, doc_id, text, lang, common_words).write.parquet(folder)
    measures = spark.read.parquet(folder)
    references = language_references(measures, common_words)

    def distance(kind: int, counts: Callable[[str], Column]) -> Column:
        each = {x: jensen_shannon(_shares(counts(x)), F.array(*map(F.lit, r[kind]))) for x, r in references.items()}
        own = F.coalesce(*[F.when(F.col("lang") == x, d) for x, d in each.items()], F.lit(None))
        nearest = F.array_min(F.array(*each.values())) if each else F.lit(None).cast("double")
        return F.coalesce(own, nearest) if each else nearest

    characters = F.when((F.col("n_chars") >= LEAST_CHARACTERS) & (F.aggregate("classes", F.lit(0), lambda a, b: a + b) > 0),
                        distance(0, lambda _: F.col("classes")))
    words = F.when(F.col("n_words") >= LEAST_COMMON_WORDS, distance(1, _word_counts))
    judged = measures.withColumns({"base_failed": _base_failed(), "character_distance": characters, "word_distance": words})
    near = (F.coalesce(F.col("character_distance") <= most_character_distance + CHARACTER_NOISE / F.sqrt("n_chars"), F.lit(True))
            & F.coalesce(F.col("word_distance") <= most_word_distance + WORD_NOISE / F.sqrt("n_words"), F.lit(True)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & near).alias("kept"), "character_distance", "word_distance")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document of the ``documents`` table."""
    return judge_documents(spark, spark.read.parquet(f"{tables}/documents.parquet"))
