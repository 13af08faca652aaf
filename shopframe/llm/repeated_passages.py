"""Passages that repeat across documents, found with a sparse suffix array.

Only suffixes that start at content-selected places are kept: the smallest hash of every run of 16
word 8-grams. Equal passages select equal places, and a passage of the least length holds at least one. Suffixes
whose first words occur in one document only are left out; the others are sorted by the words that
follow, each is compared with its neighbours from other documents, and the match is extended to both sides.
Neighbours are all there is while an 8-gram is selected at a few places. Around more common ones, every window of the least
length is hashed instead, and those that two documents hold are marked, so the work does not grow with pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.batches import map_batches
from shopframe.llm.bitmap import collect_bitmap, in_bitmap
from shopframe.llm.words import Words, word_blocks
from shopframe.session import new_run_dir

LEAST_WORDS = 50
GRAM_WORDS = 8
SELECTED_FROM = 16
NEIGHBOURS = 2
BITMAP_BITS = 26
COLUMNS = ["doc_id", "row_key", "place", "gram", "after", "before"]


def smallest_grams(words: Words, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all windows of ``least_words`` words, and the place of the smallest of the first 16 8-grams of each."""
    start = np.flatnonzero(words.has_room(least_words))
    if not len(start):
        return start, start
    grams = words.shingles(GRAM_WORDS)
    return start, start + np.lib.stride_tricks.sliding_window_view(grams, SELECTED_FROM)[start].argmin(axis=1)


def selected_places(words: Words, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the selected 8-grams of each text, in order, and their hashes."""
    place = np.unique(smallest_grams(words, least_words)[1])
    return place, words.shingles(GRAM_WORDS)[place]


def shared_grams(docs: DataFrame, least_words: int) -> DataFrame:
    """Selected 8-grams that occur in more than one of the documents, and how many places they have in all."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, placed = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for _, _, words in word_blocks(batch.column(0)):
                place, grams = selected_places(words, least_words)
                owner = np.searchsorted(words.first, place, "right").astype(np.uint64)
                found.append(np.unique(np.stack([owner, grams]), axis=1)[1])
                placed.append(grams)
            grams, n = np.unique(np.concatenate(found), return_counts=True)
            places = np.unique(np.concatenate(placed), return_counts=True)[1]
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n.astype(np.int64)), pa.array(places.astype(np.int64))],
                                             ["gram", "n", "places"])

    return (map_batches(docs.select("text"), select, "gram bigint, n bigint, places bigint")
            .groupBy("gram").agg(F.sum("n").alias("n"), F.sum("places").alias("places")).where("n > 1").select("gram", "places"))


def windows(docs: DataFrame, common: np.ndarray, least_words: int, wanted: np.ndarray | None = None) -> DataFrame:
    """Start and hash of every window of ``least_words`` words whose smallest 8-gram is common; only wanted hashes, if given."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, words in word_blocks(batch.column(2)):
                start, place = smallest_grams(words, least_words)
                start = start[in_bitmap(common, words.shingles(GRAM_WORDS)[place])]
                if not len(start):
                    continue
                window = words.shingles(least_words)[start]
                if wanted is not None:
                    keep = in_bitmap(wanted, window)
                    start, window = start[keep], window[keep]
                owner = np.searchsorted(words.first, start, "right") - 1
                rows = pa.array(owner + first)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start - words.first[owner]),
                                                  pa.array(window.view(np.int64))], ["doc_id", "row_key", "start", "window"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "row_key", "text"), cut, f"doc_id {kind}, row_key bigint, start bigint, window bigint")


def shared_windows(spark: SparkSession, docs: DataFrame, common: np.ndarray, least_words: int, folder: str) -> DataFrame:
    """The windows around common 8-grams that another document holds as well, as spans with the key of one such document."""
    (windows(docs, common, least_words).groupBy("window").agg(F.min("row_key").alias("low"), F.max("row_key").alias("high"))
     .where("low != high").write.parquet(f"{folder}/windows"))
    shared = spark.read.parquet(f"{folder}/windows")
    found = windows(docs, common, least_words, collect_bitmap(shared, "window", BITMAP_BITS))
    return found.join(shared, "window").select("doc_id", "row_key", "start", (F.col("start") + least_words).alias("end"),
                                               F.when(F.col("row_key") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("other_key"))


def suffixes(docs: DataFrame, shared: np.ndarray, common: np.ndarray, reach: int) -> DataFrame:
    """Suffixes at selected places that may be shared and are not common, with 16-bit hashes of ``reach`` words to both sides."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, words in word_blocks(batch.column(2)):
                place, grams = selected_places(words, reach + GRAM_WORDS)
                keep = in_bitmap(shared, grams) & ~in_bitmap(common, grams)
                place, grams = place[keep], grams[keep]
                owner = np.searchsorted(words.first, place, "right") - 1
                word = np.maximum(words.hashes >> np.uint64(48), np.uint64(1)).astype(">u2")
                steps = np.arange(reach)

                def around(at: np.ndarray, inside: np.ndarray) -> pa.Array:
                    near = np.where(inside, word[np.clip(at, 0, max(len(word) - 1, 0))], 0).astype(">u2") if len(at) else np.zeros((0, reach), ">u2")
                    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * reach), len(near), [None, pa.py_buffer(near.tobytes())]).cast(pa.binary())

                after, before = place[:, None] + GRAM_WORDS + steps, place[:, None] - 1 - steps
                rows = pa.array(owner + start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(place - words.first[owner]), pa.array(grams.view(np.int64)),
                     around(after, after < words.first[owner + 1][:, None]), around(before, before >= words.first[owner][:, None])], COLUMNS)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "row_key", "text"), cut,
                       f"doc_id {kind}, row_key bigint, place bigint, gram bigint, after binary, before binary")


def _compare(table: pa.Table, reach: int, least_words: int) -> pa.RecordBatch:
    """What each sorted suffix shares with those of other documents up to ``NEIGHBOURS`` rows away, as one span around its place."""
    key, gram, place = (table[c].to_numpy() for c in ("row_key", "gram", "place"))
    after, before = (np.frombuffer(b"".join(table[c].to_pylist()), ">u2").reshape(-1, reach) for c in ("after", "before"))
    start, end, other = place.copy(), place.copy(), np.full(len(key), -1)
    for step in (*range(-NEIGHBOURS, 0), *range(1, NEIGHBOURS + 1)):
        mine = np.arange(max(0, -step), len(key) - max(0, step))
        near = mine + step
        same = (gram[mine] == gram[near]) & (key[mine] != key[near])
        mine, near = mine[same], near[same]
        left, right = (np.where(equal.all(axis=1), reach, equal.argmin(axis=1)) for equal in
                       ((side[mine] == side[near]) & (side[mine] != 0) for side in (before, after)))
        long = left + right + GRAM_WORDS >= least_words
        mine = mine[long]
        start[mine] = np.minimum(start[mine], place[mine] - left[long])
        end[mine] = np.maximum(end[mine], place[mine] + GRAM_WORDS + right[long])
        other[mine] = near[long]
    rows = np.flatnonzero(other >= 0)
    mine = pa.array(rows)
    return pa.RecordBatch.from_arrays(
        [table["doc_id"].take(mine).combine_chunks(), table["row_key"].take(mine).combine_chunks(), pa.array(start[rows]),
         pa.array(end[rows]), pa.array(key[other[rows]])], ["doc_id", "row_key", "start", "end", "other_key"])


def neighbour_matches(sorted_suffixes: DataFrame, reach: int, least_words: int) -> DataFrame:
    """Compare the suffixes of each partition in their order; batches overlap so that no neighbours are parted."""
    overlap = 64

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            yield _compare(table, reach, least_words)
            held = table.slice(max(0, len(table) - overlap))

    kind = sorted_suffixes.schema["doc_id"].dataType.simpleString()
    return map_batches(sorted_suffixes.select(*COLUMNS), compare, f"doc_id {kind}, row_key bigint, start bigint, end bigint, other_key bigint")


def repeated_passages(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      least_words: int = LEAST_WORDS) -> DataFrame:
    """Every passage of at least ``least_words`` words that another document holds as well.

    Returns doc_id, start_word, end_word (not included), n_words and other_doc_id, one document that shares some of it. Overlapping
    matches are one passage. Documents without such a passage, null and short texts among them, give no row; rows
    with equal id and text are one document.
    """
    folder, reach = new_run_dir(spark, "passages"), least_words - GRAM_WORDS
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("row_key"), F.col(text).alias("text"))
    shared_grams(rows, least_words).write.parquet(f"{folder}/grams")
    grams = spark.read.parquet(f"{folder}/grams")
    # A gram with so few places has all of them within reach of each other.
    few = F.col("places") <= NEIGHBOURS + 1
    rare, common = (collect_bitmap(grams.where(part), "gram", BITMAP_BITS) for part in (few, ~few))
    found = suffixes(rows, rare, common, reach).repartition("gram").sortWithinPartitions("gram", "after", "row_key", "place")
    (neighbour_matches(found, reach, least_words).distinct()
     .unionByName(shared_windows(spark, rows, common, least_words, folder)).write.parquet(f"{folder}/matches"))
    by_place = Window.partitionBy("doc_id", "row_key").orderBy("start", "end", "other_key")
    reached = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    others = rows.select(F.col("row_key").alias("other_key"), F.col("doc_id").alias("other_doc_id")).distinct()
    return (spark.read.parquet(f"{folder}/matches")
            .withColumn("new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
            .withColumn("passage", F.sum("new").over(by_place))
            .groupBy("doc_id", "row_key", "passage")
            .agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.min("other_key").alias("other_key"))
            .join(others, "other_key")
            .select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "other_doc_id"))


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that documents of the ``documents`` table share."""
    return repeated_passages(spark, spark.read.parquet(f"{tables}/documents.parquet"))
