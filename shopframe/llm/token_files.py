"""Documents as token ids in Parquet files that can be read selectively.

Each row holds a document's ids as a list column. Ids are dictionary-encoded, positions and lengths
delta-encoded, row groups and pages have set sizes, and pages carry an index, so a reader can fetch
lengths without ids, or the ids of a few documents, without scanning a file. Rows
are in ascending document order across and within files.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.batches import map_batches
from shopframe.llm.words import CHUNK_BYTES, LOWER_CHUNK_BYTES, Words, word_blocks
from shopframe.session import new_run_dir

PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(1 << 20),
    "parquet.page.row.count.limit": "2000",
}
#: What a Python worker remembers at most: about 100 MB.
KNOWN_CHUNKS = 2_000_000
KNOWN_IDS = 12_000_000
ENCODED_AT_ONCE = 1 << 13
BLOCK_BYTES = 1 << 20
WHOLE_TEXTS = 200


class Encoder:
    """Token ids of whole texts, with an end id after each.

    With a tokenizer that ignores white space, a text's ids are those of its chunks between blanks one after the other.
    Each distinct chunk (told by a 64-bit hash) is then encoded once and remembered in a few arrays of bounded size, and blocks of
    texts are put together from the remembered ids. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_str(definition), end_id
        apart, whole, upper, lower = self._batch(["ab,", " ab, cd\n\t  ab, ", "QZ", "qz"])
        self.by_chunk = whole == apart + self._batch(["cd"])[0] + apart
        self.chunk_bytes = LOWER_CHUNK_BYTES if upper == lower else CHUNK_BYTES
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.ids = np.array([self.end_id], np.int32)
        self.starts, self.lengths = np.zeros(1, np.int32), np.ones(1, np.int32)

    def _batch(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_chunks(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chunks one after the other, and how many each has."""
        ids, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        for start in range(0, len(chunks), ENCODED_AT_ONCE):
            found = self._batch([x.decode("utf-8", "replace") for x in chunks[start:start + ENCODED_AT_ONCE]])
            lengths.append(np.fromiter(map(len, found), np.int32, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.int32, lengths[-1].sum()))
        return np.concatenate(ids), np.concatenate(lengths)

    def _slots_of(self, words: Words) -> np.ndarray:
        """Where the ids of each word are remembered; new words are encoded first."""
        hashes, first, again = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > KNOWN_CHUNKS or len(self.ids) > KNOWN_IDS:
            self._forget()
        place = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[place] != hashes
        new |= place == len(self.hashes)
        data = words.data.tobytes()
        ids, lengths = self._encode_chunks([data[words.starts[i]:words.ends[i]] for i in first[new]])
        slots = np.arange(len(self.starts), len(self.starts) + len(lengths), dtype=np.int32)
        self.hashes, self.slots = (np.insert(old, place[new], x) for old, x in ((self.hashes, hashes[new]), (self.slots, slots)))
        self.starts = np.concatenate([self.starts, (len(self.ids) + np.cumsum(lengths) - lengths).astype(np.int32)])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])
        return self.slots[np.searchsorted(self.hashes, hashes)][again]

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Start, ids and numbers of ids of consecutive blocks of texts; null counts as empty."""
        if not self.by_chunk:
            for start in range(0, len(texts), WHOLE_TEXTS):
                found = self._batch([x.as_py() or "" for x in texts[start:start + WHOLE_TEXTS]])
                yield start, np.array([i for ids in found for i in (*ids, self.end_id)], np.int32), np.array([len(x) + 1 for x in found])
            return
        for start, _, words in word_blocks(texts, BLOCK_BYTES, self.chunk_bytes):
            slots = np.insert(self._slots_of(words), words.first[1:], 0)
            lengths = self.lengths[slots]
            upto = np.cumsum(lengths)
            ids = self.ids[np.repeat(self.starts[slots] - upto + lengths, lengths) + np.arange(upto[-1])]
            ends = upto[words.first[1:] + np.arange(len(words.first) - 1)]
            yield start, ids, np.diff(ends, prepend=0)


@functools.lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition, end_id)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every document, append ``end_id`` to it and write the files to the new ``folder``.

    Null texts are empty documents with only the end id. Repeated ids and rows each keep their own document.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = _encoder(definition, end_id), 0
        for batch in batches:
            for start, ids, lengths in encoder.encode(batch.column(1)):
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[start:start + len(lengths)], pa.array(before + offsets[:-1]), pa.array(lengths),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))],
                    ["doc_id", "start_in_file", "n_tokens", "ids"])
                before += int(offsets[-1])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    rows = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    (map_batches(rows, encode, f"doc_id {kind}, start_in_file bigint, n_tokens bigint, ids array<int>")
     .select(F.spark_partition_id().alias("file_order"), "*")
     .write.options(**PARQUET_OPTIONS).parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of every document written.

    The files' own token counts, one row for each file, are added up in file order.
    """
    rows = spark.read.parquet(folder)
    files = rows.groupBy("file_order").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("file_order").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file_order", F.coalesce(before, F.lit(0)).alias("before"))
    return (rows.join(F.broadcast(files), "file_order")
            .select("doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids"))


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of each document's ids as little-endian 32-bit integers."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            values = ids.values.to_numpy(zero_copy_only=True).astype("<i4", copy=False)
            bounds = ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return map_batches(tokens, check, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenize_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the documents as token files in the shared folder and summarise what the files hold.

    ``tokenizer_file`` is a definition for the tokenizers library; by default the word tokenizer in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    folder = f"{new_run_dir(spark, 'tokens')}/documents"
    write_token_files(docs, folder, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id)
    return token_checksums(read_token_files(spark, folder))


def tokenized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts, positions and checksums of the whole ``documents`` table, read back from its token files."""
    return tokenize_documents(spark.read.parquet(f"{tables}/documents.parquet"))
