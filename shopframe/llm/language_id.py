"""Language of texts by string kernels.

Two texts are compared by the n-grams of 1 to 4 bytes that occur in both (a blended-spectrum
presence kernel, normalised by the number of n-grams in each). Kernel values to a few hundred landmark texts give the
Nyström features on which one ridge regression per language, against the rest, is
fitted. Blocks of texts are scored by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from shopframe.llm.batches import map_batches
from shopframe.llm.words import mix

LARGEST_GRAM = 4
FEATURES = 1 << 15
TEXTS_PER_LANGUAGE = 600
LANDMARKS_PER_LANGUAGE = 100
MOST_LANDMARKS = 1200
MOST_TEXTS = 60_000
LEAST_TEXTS_PER_LANGUAGE = 20
RIDGE = 1e-3
BLOCK_TEXTS = 64
BLOCK_BYTES = 1 << 20
UNKNOWN = "und"


def _letter_bytes() -> np.ndarray:
    """Per byte value: lower-cased ASCII letters and non-ASCII bytes as they are, a blank for the rest."""
    return np.array([b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint64)


_LETTER_BYTES = _letter_bytes()


def gram_presence(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Start and n-gram presence matrix (one row per text, hashed columns) of blocks of whole texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, values = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, start + 1), start + BLOCK_TEXTS, len(texts))
        letters = _LETTER_BYTES[data[offsets[start]:offsets[end]]]
        bounds = offsets[start:end + 1] - offsets[start]
        owner = np.repeat(np.arange(end - start), np.diff(bounds))
        present = np.zeros((end - start, FEATURES), np.float32)
        gram = np.zeros(len(letters), np.uint64)
        for size in range(1, min(LARGEST_GRAM, len(letters)) + 1):
            whole = len(letters) - size + 1
            gram = (gram[:whole] << np.uint64(8)) | letters[size - 1:]
            inside = owner[:whole] == owner[size - 1:]
            slot = (mix(gram + np.uint64(size << 40)) % np.uint64(FEATURES)).astype(np.int64)
            present[owner[:whole][inside], slot[inside]] = 1
        yield start, present
        start = end


@dataclass
class LanguageModel:
    """Languages and the weight of each n-gram for each of them (landmarks times coefficients)."""

    languages: list[str]
    weights: np.ndarray

    def score(self, present: np.ndarray) -> np.ndarray:
        return (present @ self.weights) / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))


def _unit_rows(bits: np.ndarray) -> np.ndarray:
    """Presence rows of length one from their packed bits."""
    present = np.unpackbits(bits, axis=1).astype(np.float32)
    present /= np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
    return present


def fit_kernel_ridge(bits: np.ndarray, labels: np.ndarray, landmarks_per_language: int = LANDMARKS_PER_LANGUAGE,
                     ridge: float = RIDGE) -> LanguageModel:
    """One-versus-rest kernel ridge regression on Nyström features of packed presence rows.

    Only the landmarks are unpacked as a whole; the other rows meet them in blocks.
    """
    languages = sorted(set(labels))
    landmarks_per_language = min(landmarks_per_language, max(1, MOST_LANDMARKS // len(languages)))
    landmarks = _unit_rows(bits[np.concatenate([np.flatnonzero(labels == x)[:landmarks_per_language] for x in languages])])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    sound = values > 1e-6 * values.max()
    root = vectors[:, sound] / np.sqrt(values[sound])
    kernel = np.concatenate([_unit_rows(bits[i:i + BLOCK_TEXTS]) @ landmarks.T for i in range(0, len(bits), BLOCK_TEXTS)])
    features = kernel @ root
    target = (labels[:, None] == np.array(languages)[None, :]).astype(np.float64)
    weight = 1 / np.maximum(target.sum(axis=0), 1) @ target.T
    normal = features.T @ (features * weight[:, None]) + ridge * np.eye(features.shape[1])
    coefficients = np.linalg.solve(normal, features.T @ (target * weight[:, None]))
    return LanguageModel(languages, (landmarks.T @ (root @ coefficients).astype(np.float32)))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang",
          texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Fit a model on about ``texts_per_language`` different texts of each language, drawn by hash; None without labelled texts.

    Every labelled language is learned. With so many that this makes more than ``MOST_TEXTS``, each has fewer texts, though at least
    ``LEAST_TEXTS_PER_LANGUAGE``. Only n-gram presence bits reach the driver, 4 KB for each of these texts.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts")).collect()
    if not counts:
        return None
    wanted = min(texts_per_language, max(LEAST_TEXTS_PER_LANGUAGE, MOST_TEXTS // len(counts)))
    shares = rows.sparkSession.createDataFrame([(r["lang"], min(1.0, wanted / r["texts"])) for r in counts], "lang string, share double")
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / F.lit(float(1 << 40)) < F.col("share")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, present in gram_presence(batch.column(0)):
                bits = [x.tobytes() for x in np.packbits(present > 0, axis=1)]
                yield pa.RecordBatch.from_arrays([batch.column(1)[start:start + len(bits)], pa.array(bits, pa.binary())],
                                                 ["lang", "grams"])

    # One row for each language.
    sample = rows.join(F.broadcast(shares), "lang").where(drawn).groupBy("lang", F.xxhash64("text").alias("key")).agg(F.first("text").alias("text"))
    found = map_batches(sample.select("text", "lang"), pack, "lang string, grams binary").orderBy("lang", "grams").toArrow()
    return fit_kernel_ridge(np.stack([np.frombuffer(x, np.uint8) for x in found["grams"].to_pylist()]), np.array(found["lang"].to_pylist()))


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (all by default) with ``_lang_pred`` and ``_lang_score`` from 0 to 1.

    Null texts and texts without a letter, and all texts if there is no model, are ``und`` with score 0.
    """
    keep = keep or docs.columns
    known = docs.select(*keep, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_letter"), F.col(text).alias("_text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, top = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            if model:
                for start, present in gram_presence(batch.column("_text")):
                    scores = model.score(present)
                    best[start:start + len(scores)] = scores.argmax(axis=1)
                    top[start:start + len(scores)] = scores.max(axis=1)
            letter = batch.column("_letter").to_numpy(zero_copy_only=False).astype(bool) & bool(model)
            names = np.array([*model.languages, UNKNOWN] if model else [UNKNOWN], object)
            lang = names[np.where(letter, best, len(names) - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(lang, pa.string()), pa.array(np.where(letter, np.clip(top, 0, 1), 0.0))],
                [*batch.schema.names[:-2], "_lang_pred", "_lang_score"])

    schema = StructType([*docs.select(*keep).schema, StructField("_lang_pred", StringType()), StructField("_lang_score", DoubleType())])
    return map_batches(known, predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a fifth of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def detect_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document of the ``documents`` table, learned from the four fifths that are not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.where(F.col("doc_id").isNotNull() & ~held_out()))
    return (with_language(docs, model, keep=["doc_id"])
            .select("doc_id", held_out().alias("held_out"), F.col("_lang_pred").alias("lang_pred"),
                    F.col("_lang_score").alias("score")))


def drop_unknown_languages(docs: DataFrame, least_score: float = 0.2) -> DataFrame:
    """The documents (doc_id, text, lang and any other columns) whose language is recognised.

    Rejected are texts without a letter and texts that resemble no learned language.
    """
    model = train(docs.where(F.col("doc_id").isNotNull() & ~held_out()))
    return (with_language(docs, model).where((F.col("_lang_pred") != UNKNOWN) & (F.col("_lang_score") >= least_score))
            .drop("_lang_pred", "_lang_score"))
