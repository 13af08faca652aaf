"""Near-duplicate documents: BagMinHash signatures, banding, exact verification and classes.

A document is the multiset of its five-word shingles (all words, if it has fewer). Texts with the same
words are one node. Texts that agree in a band of their signatures meet in a bucket; each is first
compared with the bucket's most central text and with one drawn from its own small part of
the bucket, which joins most near copies into classes. Texts of buckets that still hold several classes are
then joined on their rarest shingles: two texts that are similar enough share at least one of these, so
every remaining pair is found without pairing whole buckets. The multiset overlap of
every such pair is computed exactly, and linked texts form classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.bagminhash import signatures
from shopframe.llm.batches import map_batches
from shopframe.llm.bitmap import collect_bitmap, in_bitmap
from shopframe.llm.components import connected_components
from shopframe.llm.words import Words, mix, word_blocks
from shopframe.session import new_run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 26
BAND_SLOTS = 6
PART_TEXTS = 4
COUNT_SLOTS = 1 << 24


def _shingle_bags(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner text, shingle hash (48 bits) and count of the shingles in a block, in that order."""
    counts = words.counts()
    room = words.has_room(size)
    owner = np.repeat(np.arange(len(counts)), counts)[room]
    shingle = words.shingles(size)[room]
    short = np.flatnonzero((counts > 0) & (counts < size))
    owner, shingle = np.concatenate([owner, short]), np.concatenate([shingle, words.sequence_hashes()[short]])
    key = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (shingle >> np.uint64(16)))
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(key)))
    return (key[first] >> np.uint64(48)).astype(np.int64), key[first] & np.uint64(2**48 - 1), count


def _binary(values: np.ndarray, lengths: np.ndarray, valid: np.ndarray) -> pa.Array:
    """Variable-length binary values cut from one array; null where not valid."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    out = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])
    return pa.compute.if_else(pa.array(valid), out, None)


def text_signatures(docs: DataFrame, doc_id: str, text: str, bands: int = BANDS, band_slots: int = BAND_SLOTS) -> DataFrame:
    """Per document: doc_id, row_key, text_key (128-bit hash of its words; null without words), the hashes of
    its signature's bands, and its shingle multiset as sorted 32-bit fingerprints."""
    slots = bands * band_slots

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words in word_blocks(batch.column(2)):
                texts = end - start
                owner, shingle, count = _shingle_bags(words, SHINGLE_WORDS)
                first = signatures(owner, shingle, count.astype(np.float64), texts, slots)
                parts = first.view(np.uint64).reshape(texts, bands, band_slots)
                band = np.arange(bands, dtype=np.uint64)[None, :].repeat(texts, axis=0)
                for slot in range(band_slots):
                    band = mix(band + parts[:, :, slot])
                valid = words.counts() > 0
                keys = np.stack([words.sequence_hashes(), words.sequence_hashes(1)], axis=1)
                bag = np.repeat((shingle >> np.uint64(16)).astype(np.uint32), count)
                sizes = np.bincount(owner, count, texts).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:end], batch.column(1)[start:end], _binary(keys, np.full(texts, 16), valid),
                     pa.FixedSizeListArray.from_arrays(pa.array(band.ravel().view(np.int64)), bands).cast(pa.list_(pa.int64())),
                     _binary(bag, sizes * 4, valid)],
                    ["doc_id", "row_key", "text_key", "bands", "shingles"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("row_key"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, sign, f"doc_id {kind}, row_key bigint, text_key binary, bands array<bigint>, shingles binary")


def candidate_pairs(signed: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Pairs (a < b) of text keys to compare: every text of a bucket with two others.

    The most central text of a bucket is the one that shares most buckets with most others,
    which near copies of one original find in the original or its closest copy.
    """
    entries = (signed.where("text_key IS NOT NULL")
               .select(F.explode("bands").alias("bucket"), "text_key").distinct())
    sizes = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    entries.join(sizes, "bucket").write.parquet(f"{folder}/buckets")
    members = spark.read.parquet(f"{folder}/buckets")
    central = members.groupBy("text_key").agg(F.sum("texts").alias("met"))
    centres = (members.join(central, "text_key").groupBy("bucket")
               .agg(F.max(F.struct("met", "text_key")).alias("centre"))
               .select("bucket", F.col("centre.text_key").alias("other")))
    draw = F.xxhash64("text_key", "bucket")
    parts = members.select("bucket", "text_key", draw.alias("draw"),
                           F.pmod(draw, F.ceil(F.col("texts") / PART_TEXTS)).alias("part"))
    drawn = parts.groupBy("bucket", "part").agg(F.max_by("text_key", "draw").alias("other"))
    pairs = (members.join(centres, "bucket").select("text_key", "other")
             .unionByName(parts.join(drawn, ["bucket", "part"]).select("text_key", "other")))
    return (pairs.where("text_key != other")
            .select(F.least("text_key", "other").alias("a"), F.greatest("text_key", "other").alias("b")).distinct())


def _overlaps(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingle multisets in each row."""
    def keyed(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bags = [np.frombuffer(x.as_buffer(), np.uint32) for x in column]
        lengths = np.array([len(x) for x in bags])
        key = (np.repeat(np.arange(len(bags), dtype=np.uint64), lengths) << np.uint64(32)) | np.concatenate(bags)
        found, count = np.unique(key, return_counts=True)
        return found, count, lengths

    a, in_a, size_a = keyed(left)
    b, in_b, size_b = keyed(right)
    both, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    common = np.bincount((both >> np.uint64(32)).astype(np.int64), np.minimum(in_a[at_a], in_b[at_b]), len(left))
    return common / (size_a + size_b - common)


def similar_pairs(pairs: DataFrame, bags: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs whose shingle multisets have at least the given weighted Jaccard similarity."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                keep = pa.array(_overlaps(part.column(2), part.column(3)) >= similarity)
                yield part.select(["a", "b"]).filter(keep)

    rows = (pairs.join(bags.select(F.col("text_key").alias("a"), F.col("shingles").alias("shingles_a")), "a")
            .join(bags.select(F.col("text_key").alias("b"), F.col("shingles").alias("shingles_b")), "b")
            .select("a", "b", "shingles_a", "shingles_b"))
    return map_batches(rows, verify, "a binary, b binary")


def _numbered_shingles(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner row and hash of every shingle, repeats within a text told apart by their number, and the texts' sizes."""
    found = [np.frombuffer(x.as_buffer(), np.uint32) for x in bags]
    sizes = np.array([len(x) for x in found], np.int64)
    owner, shingle = np.repeat(np.arange(len(found)), sizes), np.concatenate([np.zeros(0, np.uint32), *found])
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])])[:len(owner)]
    number = np.arange(len(owner)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return owner, mix(shingle.astype(np.uint64) | (number.astype(np.uint64) << np.uint64(32))), sizes


def shingle_levels(bags: DataFrame) -> np.ndarray:
    """How common shingles are, by the low bits of their hash: 0 for one text at most, then 8 for each doubling."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_SLOTS, np.int32)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                _, shingle, _ = _numbered_shingles(batch.column(0).slice(start, 500))
                slot, n = np.unique(shingle & np.uint64(COUNT_SLOTS - 1), return_counts=True)
                total[slot] += n.astype(np.int32)
        slots = np.flatnonzero(total)
        for start in range(0, len(slots), 1 << 16):
            part = slots[start:start + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], ["slot", "n"])

    level = F.least(F.lit(255), F.floor(8 * F.log2("n"))).cast("bigint")
    rows = (map_batches(bags.select("shingles"), count, "slot int, n int").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1")
            .select(F.shiftright("slot", 3).alias("word"), level.alias("level"), F.expr("8 * (slot & 7)").alias("shift"))
            .groupBy("word").agg(F.expr("bit_or(shiftleft(level, shift))").alias("levels")).toArrow())
    levels = np.zeros(COUNT_SLOTS // 8, np.int64)
    levels[rows["word"].to_numpy()] = rows["levels"].to_numpy()
    return levels.view(np.uint8)


def rare_shingles(bags: DataFrame, levels: np.ndarray, similarity: float) -> DataFrame:
    """The rarest shingles of each text (text_key, component, shingles), as many as a similar text can lack and one more.

    ``place`` is the shingle's place among all of the text's, rarest first. ``leads`` marks those that are enough
    to find texts of the same size or longer. Shingles that no other text holds are left out.
    """
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                owner, shingle, sizes = _numbered_shingles(part.column(2))
                level = levels[shingle & np.uint64(COUNT_SLOTS - 1)]
                ranked = (level.astype(np.uint64) << np.uint64(56)) | (shingle >> np.uint64(8))
                order = np.lexsort((ranked, owner))
                place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                size = sizes[owner]
                least, least_longer = (np.ceil(share * size - 1e-6) for share in (similarity, 2 * similarity / (1 + similarity)))
                keep = np.flatnonzero((place <= size - least) & (level[order] > 0))
                rows = pa.array(owner[keep])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(rows), part.column(1).take(rows), pa.array(ranked[order[keep]].view(np.int64)),
                     pa.array(size[keep].astype(np.int32)), pa.array(place[keep].astype(np.int32)),
                     pa.array((place <= size - least_longer)[keep])], ["text_key", "component", "shingle", "size", "place", "leads"])

    return map_batches(bags.select("text_key", "component", "shingles"), pick,
                       "text_key binary, component binary, shingle bigint, size int, place int, leads boolean")


def remaining_pairs(spark: SparkSession, members: DataFrame, classes: DataFrame, bags: DataFrame, similarity: float,
                    folder: str) -> DataFrame:
    """Pairs (a < b) of texts in different classes that may be similar, among the texts of buckets with several classes."""
    known = classes.select(F.col("node").alias("text_key"), "component")
    placed = (members.where("texts > 2").join(known, "text_key", "left")
              .select("bucket", "text_key", F.coalesce("component", "text_key").alias("component")))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    placed.join(mixed, "bucket", "left_semi").select("text_key", "component").distinct().join(bags, "text_key").write.parquet(f"{folder}/unsettled")
    unsettled = spark.read.parquet(f"{folder}/unsettled")
    rare_shingles(unsettled, shingle_levels(unsettled), similarity).write.parquet(f"{folder}/rare")
    rare = spark.read.parquet(f"{folder}/rare")
    short, long = (rare.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("text_key", "component", "size", "place")))
                   for rare, side in ((rare.where("leads"), "a"), (rare, "b")))
    may_share = F.least(F.expr("size_a - place_a"), F.expr("size_b - place_b"))
    return (short.join(long, (short["shingle"] == long["shingle"]) & F.expr("component_a != component_b AND size_a <= size_b")
                       & (may_share * (1 + similarity) >= F.expr("size_a + size_b") * similarity - 1e-6))
            .select(F.least("text_key_a", "text_key_b").alias("a"), F.greatest("text_key_a", "text_key_b").alias("b")).distinct())


def _only(rows: DataFrame, keys: np.ndarray) -> DataFrame:
    """Rows (probe, text_key, shingles) whose probe hash may be among the keys."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probe = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            yield batch.select(["text_key", "shingles"]).filter(pa.array(in_bitmap(keys, probe)))

    return map_batches(rows, keep, "text_key binary, shingles binary")


def join_classes(spark: SparkSession, classes: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """The classes (node, component) after further links (a, b) between their nodes or nodes without a class."""
    ends = links
    for end in ("a", "b"):
        known = classes.select(F.col("node").alias(end), F.col("component").alias(f"class_{end}"))
        ends = ends.join(known, end, "left").withColumn(f"class_{end}", F.coalesce(f"class_{end}", end))
    joined = connected_components(spark, ends.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")), folder)
    joined = joined.select(F.col("node").alias("class"), F.col("component").alias("joined"))
    nodes = classes.unionByName(joined.select(F.col("class").alias("node"), F.col("class").alias("component"))).distinct()
    return nodes.join(joined, nodes["component"] == joined["class"], "left").select("node", F.coalesce("joined", "component").alias("component"))


def duplicate_classes(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """The class of near-duplicates that every document belongs to.

    Returns one row per row of ``docs``: doc_id, row_key (a hash of id and text), class_key, class_id (the smallest doc_id of the
    class) and class_rows. Documents whose words are the same are always in one class; a document without
    words, null texts included, is only in a class with rows of the same doc_id.
    """
    folder = new_run_dir(spark, "near-duplicates")
    text_signatures(docs, doc_id, text).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    candidate_pairs(signed, spark, folder).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    probe = F.xxhash64("text_key").alias("probe")
    compared = pairs.select(F.col("a").alias("text_key")).unionByName(pairs.select(F.col("b").alias("text_key")))
    wanted = collect_bitmap(compared.select(probe), "probe")
    _only(signed.where("text_key IS NOT NULL").select(probe, "text_key", "shingles"), wanted).groupBy("text_key").agg(
        F.first("shingles").alias("shingles")).write.parquet(f"{folder}/compared")
    bags = spark.read.parquet(f"{folder}/compared")
    classes = connected_components(spark, similar_pairs(pairs, bags, similarity), folder)
    remaining_pairs(spark, spark.read.parquet(f"{folder}/buckets"), classes, bags, similarity, folder).write.parquet(f"{folder}/remaining")
    links = similar_pairs(spark.read.parquet(f"{folder}/remaining"), bags, similarity)
    classes = join_classes(spark, classes, links, f"{folder}/joined")

    wordless = F.concat(F.lit("no words "), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary")
    rows = signed.select("doc_id", "row_key", F.coalesce("text_key", wordless).alias("text_key"))
    texts = rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("rows"))
    texts = texts.join(classes, texts["text_key"] == classes["node"], "left").select(
        "text_key", F.coalesce("component", "text_key").alias("component"), "doc_id", "rows")
    sizes = texts.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.sum("rows").alias("class_rows"))
    texts = texts.select("text_key", "component").join(sizes, "component")
    return rows.join(texts, "text_key").select("doc_id", "row_key", F.col("component").alias("class_key"),
                                               "class_id", "class_rows")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents (doc_id, text and any other columns) with one row of each near-duplicate class."""
    kept = (duplicate_classes(spark, docs, similarity=similarity).where("doc_id <=> class_id")
            .groupBy("class_key").agg(F.min("row_key").alias("_kept_key")).select("_kept_key"))
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    return (keyed.join(kept, F.col("_row_key") == F.col("_kept_key"), "left_semi")
            .dropDuplicates(["_row_key"]).drop("_row_key"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class of every document of the ``documents`` table: doc_id, class_id and class_rows."""
    return duplicate_classes(spark, spark.read.parquet(f"{tables}/documents.parquet")).select("doc_id", "class_id", "class_rows")
