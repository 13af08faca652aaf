"""Benchmark passages inside documents, found by a prefix-filtered set join.

Every item is cut into windows of ten consecutive words (a shorter item is one
window). A window is a set of word shingles; a document can only contain the
window if it has every one of them, so looking for the rarest shingle is
enough. Shingles are ordered by their number of occurrences in all documents,
documents are joined with the windows on that one prefix shingle, positions and
lengths that do not fit are dropped, and the words themselves are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.batches import map_batches
from shopframe.llm.bitmap import collect_bitmap, in_bitmap
from shopframe.llm.words import word_blocks

WINDOW_WORDS = 10
SHINGLE_WORDS = 3


def item_windows(items: DataFrame, item_id: str, text: str, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per window: its item, its words and the hashes of its shingles in order.

    Items without words, null texts included, have no window.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, words, hashes = [], [], []
            for start, end, found in word_blocks(batch.column(1)):
                by_size = {k: found.shingles(k) for k in range(1, SHINGLE_WORDS + 1)}
                for i in range(start, end):
                    first, last = found.first[i - start], found.first[i - start + 1]
                    length = min(window_words, last - first)
                    size = min(SHINGLE_WORDS, length)
                    own = found.text(first, last)
                    for at in range(first, last - length + 1) if length else ():
                        ids.append(batch.column(0)[i].as_py())
                        words.append(own[at - first:at - first + length])
                        hashes.append(by_size[size][at:at + length - size + 1].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.string()), pa.array(words, pa.list_(pa.string())), pa.array(hashes, pa.list_(pa.int64()))],
                ["item_id", "window", "shingles"])

    rows = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text"))
    return map_batches(rows, cut, "item_id string, window array<string>, shingles array<bigint>")


def shingle_frequencies(docs: DataFrame, text: str, wanted: np.ndarray, sizes: list[int]) -> DataFrame:
    """Occurrences in all documents of the shingles in the ``wanted`` bitmap."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for _, _, words in word_blocks(batch.column(0)):
                for size in sizes:
                    hashes = words.shingles(size)
                    keep = in_bitmap(wanted, hashes)
                    found.append(hashes[keep][words.has_room(size)[keep]])
            shingles, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(n.astype(np.int64))],
                                             ["shingle", "n"])

    return (map_batches(docs.select(text), count, "shingle bigint, n bigint")
            .groupBy("shingle").agg(F.sum("n").alias("n")))


def prefix_shingles(windows: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Each distinct window with its rarest shingle and that shingle's place in it."""
    single = (windows.select("window", "shingles").distinct()
              .select("window", F.posexplode("shingles").alias("offset", "shingle")))
    rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")
    return (single.join(frequencies, "shingle", "left")
            .groupBy("window").agg(F.min(rarity).alias("rarest"))
            .select("window", F.col("rarest.shingle").alias("shingle"), F.col("rarest.offset").alias("offset")))


def prefix_matches(docs: DataFrame, wanted: np.ndarray, sizes: list[int], window_words: int) -> DataFrame:
    """Places of prefix shingles in documents, each with the words around it.

    ``docs`` has the columns doc_id, row_key and text. Every document also gives one row
    without a context, which carries its number of words; its ``shingle`` is the row key.
    """
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(1).to_numpy(zero_copy_only=False)
            for start, end, words in word_blocks(batch.column(2)):
                row, place, before = [np.arange(start, end)], [np.zeros(end - start, np.int64)], [np.zeros(end - start, np.int64)]
                shingle, context = [keys[start:end]], [None] * (end - start)
                text = words.normalized()
                for size in sizes:
                    hashes = words.shingles(size)
                    at = np.flatnonzero(in_bitmap(wanted, hashes) & words.has_room(size))
                    owner = np.searchsorted(words.first, at, "right") - 1
                    low = np.maximum(words.first[owner], at - (window_words - size))
                    high = np.minimum(words.first[owner + 1], at + window_words)
                    row.append(owner + start)
                    place.append(at - words.first[owner])
                    before.append(at - low)
                    shingle.append(hashes[at].view(np.int64))
                    context += [text[a:b].decode("utf-8", "replace")
                                for a, b in zip(words.starts[low], words.ends[high - 1])]
                rows = np.concatenate(row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(keys[rows]), pa.array(words.counts()[rows - start]),
                     pa.array(np.concatenate(shingle)), pa.array(np.concatenate(place)),
                     pa.array(np.concatenate(before)), pa.array(context, pa.string())],
                    ["doc_id", "row_key", "n_words", "shingle", "place", "before", "context"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(
        docs.select("doc_id", "row_key", "text"), probe,
        f"doc_id {kind}, row_key bigint, n_words bigint, shingle bigint, place bigint, before bigint, context string")


def benchmark_hits(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text",
                   window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of every document lies in windows of benchmark items.

    Returns one row per row of ``docs``: doc_id, row_key (a hash of id and text), n_words,
    n_hit (words inside any occurrence of a window), n_items and item_ids (the items with an
    occurring window, sorted as strings), and contaminated (n_hit > 0). Null and empty texts have no words;
    repeated rows each get their own result; an item without an id marks words but is not listed.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("row_key"), F.col(text).alias("text"))
    windows = item_windows(items, item_id, item_text, window_words)
    shingles = windows.select(F.explode("shingles").alias("shingle"), F.least(F.size("window"), F.lit(SHINGLE_WORDS)).alias("size"))
    sizes = sorted(r["size"] for r in shingles.select("size").distinct().collect())
    frequencies = shingle_frequencies(docs, "text", collect_bitmap(shingles, "shingle"), sizes)
    prefixes = prefix_shingles(windows, frequencies)
    prefixes = windows.select("item_id", "window").distinct().join(prefixes, "window")

    found = prefix_matches(docs, collect_bitmap(prefixes, "shingle"), sizes, window_words)
    start = F.col("place") - F.col("offset")
    length = F.size("window")
    first = F.col("before") - F.col("offset")
    around = F.split("context", " +")
    fits = (first >= 0) & (first + length <= F.size(around))
    same = F.when(fits, F.slice(around, first.cast("int") + 1, length) == F.col("window"))
    span = F.when(same, F.struct(start.alias("start"), (start + length).alias("end")))
    per_row = (found.join(prefixes, "shingle", "left")
               .select("doc_id", "row_key", "n_words", F.col("context").isNull().cast("int").alias("copy"),
                       span.alias("span"), F.when(same, F.col("item_id")).alias("item_id"))
               .groupBy("doc_id", "row_key")
               .agg(F.max("n_words").alias("n_words"), F.sum("copy").cast("int").alias("copies"),
                    F.array_sort(F.collect_set("span")).alias("spans"),
                    F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    nothing = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("upto"))
    covered = F.aggregate("spans", nothing, lambda done, s: F.struct(
        (done.hit + F.greatest(F.lit(0), s.end - F.greatest(s.start, done.upto))).alias("hit"),
        F.greatest(s.end, done.upto).alias("upto")), lambda done: done.hit)
    return (per_row.withColumn("n_hit", covered)
            .select(F.explode(F.sequence(F.lit(1), "copies")).alias("copy"), "*")
            .select("doc_id", "row_key", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                    "item_ids", (F.col("n_hit") > 0).alias("contaminated")))


def drop_contaminated(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents (doc_id, text and any other columns) that hold no window of a benchmark item."""
    bad = (benchmark_hits(docs, items, window_words=window_words).where("contaminated")
           .select(F.col("row_key").alias("_contaminated_key")).distinct())
    return docs.join(bad, F.xxhash64("doc_id", "text") == F.col("_contaminated_key"), "left_anti")


def decontaminate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark overlap of every document of the ``documents`` table.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the item ids, comma-joined) and contaminated.
    """
    hits = benchmark_hits(spark.read.parquet(f"{tables}/documents.parquet"),
                          spark.read.parquet(f"{tables}/benchmark.parquet"))
    return hits.select("doc_id", "n_words", "n_hit", "n_items",
                       F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
