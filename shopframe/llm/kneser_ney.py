"""Perplexity of documents under an n-gram model of trusted text.

The model is an interpolated Kneser-Ney model of word pairs with modified discounts; words are what stands between blanks, so odd
case and symbols count. The log-probability of
a document is a sum over its words and pairs of values that the model tables hold, and anything
unseen adds nothing to the value of unknown words. That makes scoring a join of counts:
the most frequent entries, a table of bounded size, are looked up inside the tasks, and only the
occurrences of the others are shuffled to the rest of the model. Most pairs of a text occur once, so these
are many: they travel as packed arrays, and for one part of the model at a time, which keeps the disk needed
below the size of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.batches import map_batches
from shopframe.llm.bitmap import collect_bitmap, in_bitmap
from shopframe.llm.url_filters import in_list
from shopframe.llm.words import CHUNK_BYTES, Words, word_blocks
from shopframe.session import new_run_dir, shuffles_dropped

FREQUENT_ENTRIES = 3_000_000
COUNTED_PAIRS = 4_000_000
PARTS = 4
BUCKET_ENTRIES = 100_000
LEAST_BUCKETS = 64
QUANTILE = 0.99
MARGIN = 1.5
LEAST_WORDS = 10
_WORD = 0xFFFFFFFF


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """32-bit word numbers (never 0), and each word with the next as one 64-bit number where both are in one text."""
    word = np.maximum(words.hashes >> np.uint64(32), np.uint64(1))
    first = np.flatnonzero(words.has_room(2))
    return word, (word[first] << np.uint64(32)) | word[first + 1]


def pair_counts(texts: DataFrame, text: str) -> DataFrame:
    """How often each word pair occurs: pair and n. Tasks add up their counts before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, _, words in word_blocks(batch.column(0), word_bytes=CHUNK_BYTES):
                held.append(_pairs(words)[1])
                if sum(map(len, held)) >= COUNTED_PAIRS:
                    yield _counted(held)
                    held = []
        if held:
            yield _counted(held)

    return map_batches(texts.select(text), count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def _counted(held: list[np.ndarray]) -> pa.RecordBatch:
    pairs, n = np.unique(np.concatenate(held), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n.astype(np.int64))], ["pair", "n"])


def discounts(counts: DataFrame, n: str) -> list[float]:
    """What modified Kneser-Ney smoothing takes from counts of 1, 2 and more, by the numbers of counts 1 to 4."""
    found = {r[n]: r["count"] for r in counts.where(F.col(n) <= 4).groupBy(n).count().collect()}
    if not all(found.get(k) for k in (1, 2, 3, 4)):
        return [0.5, 1.0, 1.5]
    share = found[1] / (found[1] + 2 * found[2])
    taken = [k - (k + 1) * share * found[k + 1] / found[k] for k in (1, 2, 3)]
    return [min(max(d, 0.05), k - 0.05) for k, d in zip((1, 2, 3), taken)]


def _discount(n: Column, taken: list[float]) -> Column:
    return F.when(n == 1, taken[0]).when(n == 2, taken[1]).otherwise(taken[2])


def _part(entry: Column) -> Column:
    """The part of the model that holds an entry: 0 to PARTS - 1."""
    return F.shiftrightunsigned(_folded(entry), 8) % PARTS


def _folded(entry: Column) -> Column:
    """Both halves of an entry as one 32-bit number."""
    return entry.bitwiseXOR(F.shiftrightunsigned(entry, 32)).bitwiseAND(_WORD)


def train(spark: SparkSession, trusted: DataFrame, folder: str, text: str = "text") -> tuple[DataFrame, float]:
    """Model entries (entry, value, n and part) and the log-probability of an unknown word.

    An entry is a pair, a word as the second of any pair (in the low half), or a word as the first (in the high half).
    Nearly all pairs occur once, so they are joined to their words one part at a time: the disk needed is that of one part.
    """
    with shuffles_dropped(spark):
        pair_counts(trusted, text).sortWithinPartitions("pair").write.option("compression", "zstd").parquet(f"{folder}/pairs")
        pairs = spark.read.parquet(f"{folder}/pairs")
        taken = discounts(pairs, "n")
        n, first, second = F.col("n"), F.shiftrightunsigned("pair", 32), F.col("pair").bitwiseAND(_WORD)
        (pairs.groupBy(first.alias("first")).agg(F.sum("n").alias("total"), F.sum(_discount(n, taken)).alias("freed"))
         .write.parquet(f"{folder}/firsts"))
        pairs.groupBy(second.alias("second")).agg(F.count(F.lit(1)).alias("before")).write.parquet(f"{folder}/seconds")
        firsts, seconds = spark.read.parquet(f"{folder}/firsts"), spark.read.parquet(f"{folder}/seconds")

        lower = discounts(seconds, "before")
        sums = seconds.agg(F.sum("before").alias("pairs"), F.sum(_discount(F.col("before"), lower)).alias("freed"),
                           F.count(F.lit(1)).alias("words")).first()
        if not sums["words"]:
            return spark.createDataFrame([], "entry bigint, value float, n bigint, part bigint"), 0.0
        unknown = sums["freed"] / sums["pairs"] / (sums["words"] + 1)
        alone = (F.col("before") - _discount(F.col("before"), lower)) / sums["pairs"] + unknown

        def add(entries: DataFrame, part: Column) -> None:
            (entries.select("entry", F.col("value").cast("float").alias("value"), "n", part.alias("part"))
             .write.mode("append").partitionBy("part").option("compression", "zstd").parquet(f"{folder}/entries"))

        add(seconds.select(F.col("second").alias("entry"), F.log(alone / unknown).alias("value"), F.col("before").alias("n"))
            .unionByName(firsts.select(F.shiftleft("first", 32).alias("entry"), F.log(F.col("freed") / F.col("total")).alias("value"),
                                       F.col("total").alias("n"))), _part(F.col("entry")))
        for part in range(PARTS):
            seen = (pairs.where(_part(F.col("pair")) == part).join(firsts, first == F.col("first"))
                    .select("pair", "n", ((n - _discount(n, taken)) / F.col("freed")).alias("share"))
                    .join(seconds, second == F.col("second")))
            add(seen.select(F.col("pair").alias("entry"), F.log1p(F.col("share") / alone).alias("value"), "n"), F.lit(part).cast("bigint"))
    return spark.read.schema("entry bigint, value float, n bigint, part bigint").parquet(f"{folder}/entries"), float(np.log(unknown))


def _split_entries(entries: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, DataFrame, int]:
    """Sorted keys and values of the entries above the count that at most ``most`` entries exceed, the others and their number.

    Entries seen once are never frequent: a task would rarely need them. Counts are told apart by about one part in a hundred,
    so the driver gets a few thousand rows whatever the corpus.
    """
    held, least, size = 0, None, F.floor(F.log2("n") * 64)
    sizes = entries.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    for row in sizes:
        if row["size"] == 0 or held + row["count"] > most:
            break
        held, least = held + row["count"], row["size"]
    frequent = F.lit(False) if least is None else size >= least
    found = entries.where(frequent).select("entry", "value").toArrow()
    keys = found["entry"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["value"].to_numpy()[order], entries.where(~frequent), sum(row["count"] for row in sizes) - held


def _to_bytes(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second bytes and so on: sorted or small numbers then compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def _from_bytes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


_PACKED = "bucket bigint, row bigint, entries binary, rows binary, amounts binary"


def _packed(entries: np.ndarray, buckets: int, row: int | None, rows: np.ndarray | None, amounts: np.ndarray | None) -> pa.RecordBatch:
    """One record for each bucket with its entries in ascending order, and what belongs to them."""
    bucket = ((entries ^ (entries >> np.uint64(32))) & np.uint64(_WORD)) % np.uint64(buckets)
    order = np.lexsort((entries, bucket))
    found, first = np.unique(bucket[order], return_index=True)
    cut = lambda numbers: [None if numbers is None else _to_bytes(numbers[at]) for at in np.split(order, first[1:])][:len(found)]
    return pa.RecordBatch.from_arrays(
        [pa.array(found.astype(np.int64)), pa.array([row] * len(found), pa.int64()),
         *(pa.array(cut(numbers), pa.binary()) for numbers in (entries, rows, amounts))], ["bucket", "row", "entries", "rows", "amounts"])


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the values of the entries that rows ask for. A bucket's part of the model comes before what asks for it."""
    bucket, model, keys, values = None, [], None, None
    for batch in batches:
        for record in batch.to_pylist():
            if record["bucket"] != bucket:
                bucket, model, keys = record["bucket"], [], None
            if record["row"] is None:
                model.append((_from_bytes(record["entries"], np.uint64), _from_bytes(record["amounts"], np.float32)))
            elif record["amounts"] is not None:
                amounts = _from_bytes(record["amounts"], np.float64)
                yield _sums(record["row"] + _from_bytes(record["rows"], np.uint32).astype(np.int64), amounts[:len(amounts) // 2],
                            _from_bytes(record["entries"], np.int64), amounts[len(amounts) // 2:].astype(np.int64))
            elif model:
                if keys is None:
                    keys, values = (np.concatenate(column) for column in zip(*model))
                    order = np.argsort(keys)
                    keys, values = keys[order], values[order]
                asked, rows = _from_bytes(record["entries"], np.uint64), _from_bytes(record["rows"], np.uint32)
                found = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
                known = keys[found] == asked
                rows, at = np.unique(rows[known], return_inverse=True)
                yield _sums(record["row"] + rows.astype(np.int64), np.bincount(at, values[found[known]], len(rows)))


def _sums(rows: np.ndarray, sums: np.ndarray, row_keys: np.ndarray | None = None, words: np.ndarray | None = None) -> pa.RecordBatch:
    none = pa.nulls(len(rows), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(rows), none if row_keys is None else pa.array(row_keys), none if words is None else pa.array(words),
         pa.array(sums, pa.float64())], ["row", "row_key", "n_words", "log_probability"])


def _add_part(spark: SparkSession, docs: DataFrame, entries: DataFrame, part: int, unknown: float, frequent_entries: int,
              folder: str) -> None:
    """Write row_key, n_words and what one part of the model adds to the log-probability of each row of ``docs``."""
    keys, values, others, left = _split_entries(entries.where(F.col("part") == part), frequent_entries)
    rare = collect_bitmap(others.select(_folded(F.col("entry")).alias("entry")), "entry", 26)
    table = spark.sparkContext.broadcast((keys, values, rare))
    buckets = max(LEAST_BUCKETS, left // BUCKET_ENTRIES)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values, rare = table.value
        for batch in batches:
            if not batch.num_rows:
                continue
            row = batch.column(0).to_numpy()
            place_in_batch = (row - row[0]).astype(np.uint32)
            sums, counts, asked, askers = [], [], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)]
            for start, end, words in word_blocks(batch.column(2), word_bytes=CHUNK_BYTES):
                word, pair = _pairs(words)
                owner = np.repeat(np.arange(end - start), words.counts())
                follows = words.has_room(2)
                entry = np.concatenate([word, word[follows] << np.uint64(32), pair])
                folded = (entry ^ (entry >> np.uint64(32))) & np.uint64(_WORD)
                mine = np.flatnonzero((folded >> np.uint64(8)) % np.uint64(PARTS) == part)
                place = np.concatenate([owner, owner[follows], owner[follows]])[mine]
                entry, at = np.unique(entry[mine], return_inverse=True)
                known, value = np.zeros(len(entry), bool), np.zeros(len(entry))
                if len(keys):
                    found = np.minimum(np.searchsorted(keys, entry), len(keys) - 1)
                    known = keys[found] == entry
                    value = np.where(known, values[found], 0)
                sums.append(np.bincount(place, value[at], end - start) + (unknown * words.counts() if part == 0 else 0))
                counts.append(words.counts())
                rest = np.flatnonzero((~known & in_bitmap(rare, entry ^ (entry >> np.uint64(32))))[at])
                asked.append(entry[at[rest]])
                askers.append(place_in_batch[start + place[rest]])
            amounts = np.concatenate([*sums, *counts]).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(row[0]) % buckets]), pa.array([int(row[0])]), *(pa.array([_to_bytes(x)], pa.binary()) for x in (
                    batch.column(1).to_numpy(), place_in_batch, amounts))], ["bucket", "row", "entries", "rows", "amounts"])
            yield _packed(np.concatenate(asked), buckets, int(row[0]), np.concatenate(askers), None)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= COUNTED_PAIRS:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        return _packed(rows["entry"].to_numpy().view(np.uint64), buckets, None, None, rows["value"].to_numpy())

    asking = map_batches(docs, score, _PACKED)
    model = map_batches(others.select("entry", "value"), pack, _PACKED)
    sums = map_batches(asking.unionByName(model).repartition("bucket").sortWithinPartitions("bucket", F.col("row").asc_nulls_first()),
                       _look_up, "row bigint, row_key bigint, n_words bigint, log_probability double")
    (sums.groupBy("row").agg(F.max("row_key").alias("row_key"), F.max("n_words").alias("n_words"),
                             F.sum("log_probability").alias("log_probability"))
     .drop("row").write.mode("append").parquet(f"{folder}/scores"))
    table.destroy()


def perplexities(spark: SparkSession, docs: DataFrame, entries: DataFrame, unknown: float, folder: str,
                 text: str = "text", frequent_entries: int = FREQUENT_ENTRIES) -> DataFrame:
    """row_key (hash of id and text), n_words and perplexity of each distinct row of ``docs`` (doc_id and text); null without words.

    Each part of the model scores all rows in its turn, with up to ``frequent_entries`` entries looked up inside the tasks.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.xxhash64("doc_id", text).alias("row_key"), F.col(text).alias("text"))
    with shuffles_dropped(spark):
        for part in range(PARTS):
            _add_part(spark, rows, entries, part, unknown, frequent_entries, folder)
    # Equal rows have equal sums in every part, so the mean over all of them is that of one row.
    scores = (spark.read.parquet(f"{folder}/scores").groupBy("row_key")
              .agg(F.max("n_words").alias("n_words"), (F.avg("log_probability") * PARTS).alias("whole")))
    return scores.select("row_key", "n_words", F.when(F.col("n_words") > 0, F.exp(-F.col("whole") / F.col("n_words"))).alias("perplexity"))


def judge_by_perplexity(spark: SparkSession, docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE,
                        margin: float = MARGIN) -> DataFrame:
    """doc_id, lang, n_words, perplexity, most_perplexity and kept for every row of ``docs`` (doc_id, text, lang).

    The model learns from the documents whose ids ``trusted`` lists. A language's limit is ``margin`` times the given quantile of
    the perplexity of its trusted documents; unlabelled documents are a language of their own. Documents with fewer than
    ``LEAST_WORDS`` words, null texts included, are kept, as are languages without trusted documents.
    """
    folder = new_run_dir(spark, "perplexity")
    docs = docs.select("doc_id", "text", "lang")
    learned = in_list(docs.select("doc_id", "text"), "doc_id", trusted, "doc_id").where("_listed")
    entries, unknown = train(spark, learned, folder)
    scores = perplexities(spark, docs, entries, unknown, folder)
    rows = docs.select("doc_id", "lang", F.xxhash64("doc_id", "text").alias("row_key")).join(scores, "row_key")
    rows = in_list(rows, "doc_id", trusted, "doc_id")
    limits = (rows.where(F.col("_listed") & (F.col("n_words") >= LEAST_WORDS)).groupBy(F.col("lang").alias("_lang"))
              .agg((F.percentile_approx("perplexity", quantile, 10_000) * margin).alias("most_perplexity")))
    fits = (F.col("n_words") < LEAST_WORDS) | F.col("most_perplexity").isNull() | (F.col("perplexity") <= F.col("most_perplexity"))
    return (rows.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left")
            .select("doc_id", "lang", "n_words", "perplexity", "most_perplexity", fits.alias("kept")))


def document_perplexity(spark: SparkSession, tables: str) -> DataFrame:
    """Perplexity and verdict of every document of the ``documents`` table, learned from those labelled good and not toxic."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return judge_by_perplexity(spark, spark.read.parquet(f"{tables}/documents.parquet"),
                               labels.where("quality = 1 AND toxic = 0").select("doc_id"))
