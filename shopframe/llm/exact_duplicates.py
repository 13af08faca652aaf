"""Exact duplicates: texts that are the same but for their white space.

Texts are compared by the SHA-256 of what remains without white space. A few texts can make up most of a corpus, and a
shuffle by digest would send all copies of such a text to one task. So a Misra-Gries summary of bounded size names the
digests that may be frequent, the row that stays is worked out exactly for each of them, and this short list is sent to
all tasks, which settle the copies where they lie. Only the other rows are shuffled by their digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.session import new_run_dir

BLANK_CHARACTERS = " \t\n\x0b\x0c\r"
COUNTERS = 16_384


def text_digest(text: str) -> Column:
    """SHA-256 of a text without its white space, as binary; a null text counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), BLANK_CHARACTERS, ""), 256))


def frequent_winners(digests: DataFrame, best: Column, counters: int) -> DataFrame:
    """digest, winner and copies of the digests that a summary with ``counters`` counters finds to be frequent.

    No digest on more than about 1.4 rows in ``counters`` is missed; there are at most ``counters`` rows. Their figures are exact.
    """
    short = F.xxhash64("digest")
    summary = digests.select(short.alias("short")).agg(F.expr(f"approx_top_k(short, {counters}, {counters})").alias("top"))
    named = summary.select(F.explode("top.item").alias("short"))
    return (digests.join(F.broadcast(named), short == F.col("short"), "left_semi")
            .groupBy("digest").agg(F.min(best).alias("winner"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))


def mark_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: list[str] | None = None,
                    counters: int = COUNTERS) -> DataFrame:
    """The ``keep`` columns (all by default) of every row of ``docs`` with a struct ``_duplicate`` on its group of equal texts.

    Its fields are keep_id (id of the row that stays), group_size, kept and text_sha256 (hexadecimal). The row whose original text
    has the most characters stays; then the one with the smallest id, null ids last; of rows equal in both, any one. Null, empty
    and blank texts are all equal.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "exact-duplicates")
    (docs.select(F.struct(*(keep or docs.columns)).alias("row"), F.col(doc_id).alias("id"), text_digest(text).alias("digest"),
                 F.coalesce(F.char_length(text), F.lit(0)).alias("length"), F.monotonically_increasing_id().alias("place"))
     .write.parquet(f"{folder}/digests"))
    digests = spark.read.parquet(f"{folder}/digests")
    best = F.struct((-F.col("length")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id", "place")
    frequent_winners(digests, best, counters).write.parquet(f"{folder}/frequent")
    frequent = F.broadcast(spark.read.parquet(f"{folder}/frequent"))

    same = Window.partitionBy("digest")
    others = digests.join(frequent, "digest", "left_anti").withColumns(
        {"winner": F.min(best).over(same), "copies": F.count(F.lit(1)).over(same)})
    return digests.join(frequent, "digest").unionByName(others).select("row.*", F.struct(
        F.col("winner.id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("place") == F.col("winner.place")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")).alias("_duplicate"))


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when each group of equal texts keeps one, with their columns."""
    whole = docs.select(F.struct(*docs.columns).alias("document"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return mark_duplicates(whole, "id", "text", keep=["document"]).where("_duplicate.kept").select("document.*")


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document of the ``documents`` table with the document that stays of its group of equal texts."""
    return mark_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), keep=["doc_id"]).select("doc_id", "_duplicate.*")
