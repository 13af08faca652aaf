"""Mix sources to target weights by repeating and thinning their documents.

The sources share the size of the whole corpus by weight, but none gets more than
``MAX_REPEATS`` times its own size. A source's rate is its share over its size: every document is
taken floor(rate) times, and once more with a probability equal to the fraction.
The extra copies are drawn evenly over documents of all sizes: within small groups of a
source, ordered by size, a document gets one when a running sum of the fraction, started at a hashed
number, passes a whole number. Each document's chance is exactly the fraction, and a source's
total stays close to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.llm.columns import blank_separated_words, unused_prefix

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
GROUP_ROWS = 1000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source of ``sizes`` (columns source and size) with its rows, source_size and target.

    Weights go round over the sources in code point order, null last. What a
    source cannot take is shared again by weight among the others: with the sources ordered by
    how soon they fill up, the first that does not fill fixes the level for all after it.
    """
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    everything = Window.partitionBy(F.lit(1))
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    most = F.col("source_size") * max_repeats
    left = F.sum("source_size").over(everything) - (F.sum(most).over(by_fill) - most)
    level = left / (F.sum("weight").over(everything) - F.sum("weight").over(by_fill) + F.col("weight"))
    return (sources.withColumn("fill", most / F.col("weight")).withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "level"))).over(everything)["level"])
            .select("source", "rows", "source_size",
                    F.least(most.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _unit(*values: str | Column) -> Column:
    """A hashed number from 0 to below 1."""
    return F.pmod(F.xxhash64(*values), F.lit(1 << 52)) / F.lit(float(1 << 52))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                    weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0, name: str = "_mix") -> DataFrame:
    """Every row of ``docs`` with a struct column called ``name``: size, source_size, target and copies.

    The size is the text's number of words; null and empty texts have size 0 and are taken like the rest of their
    source. Documents without a source form one source. Equal input gives equal copies whatever its order.
    """
    own = unused_prefix(docs)
    size, tie, group, of, mix = (own + x for x in ("size", "tie", "group", "source", "mix"))
    sized = docs.withColumn(size, F.size(blank_separated_words(text)).cast("long"))
    targets = source_targets(sized.select(F.col(source).alias("source"), F.col(size).alias("size")), weights, max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.select(F.col("source").alias(of), F.struct("source_size", "target", rate.alias("rate"), "rows").alias(mix))
    keyed = sized.withColumn(tie, F.xxhash64(F.lit(seed), doc_id, text))
    joined = keyed.join(targets, keyed[source].eqNullSafe(targets[of]))
    joined = joined.withColumn(group, F.pmod(tie, F.ceil(F.col(mix)["rows"] / GROUP_ROWS)))
    place = F.row_number().over(Window.partitionBy(of, group).orderBy(size, tie))
    rate = F.col(mix)["rate"]
    fraction = rate - F.floor(rate)
    start = _unit(F.lit(seed), of, group)
    extra = F.floor(place * fraction + start) - F.floor((place - 1) * fraction + start)
    copies = (F.floor(rate) + extra).cast("int")
    return joined.select(*docs.columns, F.struct(F.col(size).alias("size"), F.col(mix)["source_size"].alias("source_size"),
                                                 F.col(mix)["target"].alias("target"), copies.alias("copies")).alias(name))


def repeat_to_weights(docs: DataFrame, **options) -> DataFrame:
    """The documents as mixed: each row as often as it is taken, with its own columns."""
    mix = unused_prefix(docs) + "taken"
    taken = mixed_documents(docs, name=mix, **options).where(F.col(mix)["copies"] > 0)
    return taken.withColumn(mix, F.explode(F.sequence(F.lit(1), F.col(mix)["copies"]))).drop(mix)


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes of every document of the ``documents`` table, and its source's size and target."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source")
    return mixed_documents(docs).select("doc_id", "_mix.size", "_mix.source_size", "_mix.target",
                                        (F.col("_mix.copies") * F.col("_mix.size")).alias("taken"))
