"""Allow and block web pages by URL rules and by a list of URLs.

The listed URLs go into a blocked Bloom filter: each has one bit in every 64-bit word of one 512-bit
block. The filter has a bounded size whatever the length of the list, so every task gets a copy; pages that pass it are
joined exactly with the list, which removes false positives. Everything is column expressions and joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_WORDS = 8
BITS_PER_URL = 16
MOST_BLOCKS = 1 << 17
SENT_KEYS = 500_000
TRACKING = r"^(utm_.*|ref|fbclid|gclid)(=.*)?$"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


DEFAULT_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: str) -> Column:
    """From the first ``://`` up to a slash, question mark or hash, with A-Z lower-cased; empty without a ``://``."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: str) -> Column:
    """What follows the host up to a question mark or hash; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: str) -> Column:
    """One spelling for the URLs of a page: without scheme, ``www.``, standard port, fragment, tracking
    parameters and closing slash, and with sorted parameters. Null if the URL has no host."""
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^www\.", ""), r":(80|443)$", "")
    query = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_sort(F.filter(query, lambda x: (x != "") & ~x.rlike(TRACKING)))
    address = F.concat(host, F.regexp_replace(url_path(url), r"/+$", ""))
    return F.when(host != "", F.when(F.size(kept) > 0, F.concat(address, F.lit("?"), F.concat_ws("&", kept))).otherwise(address))


def _masks(key: str) -> list[Column]:
    """The key's bit in each word of its block."""
    bits = F.xxhash64(key, F.lit(1))
    place = [F.shiftrightunsigned(bits, 6 * i).bitwiseAND(63).cast("int") for i in range(BLOCK_WORDS)]
    return [F.call_function("shiftleft", F.lit(1).cast("long"), x) for x in place]


def bloom_blocks(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """The blocks that hold a bit: column block and one 64-bit column per word."""
    bits = keys.select(F.pmod(F.xxhash64(key), F.lit(blocks)).alias("_block"), *[m.alias(f"_word_{i}") for i, m in enumerate(_masks(key))])
    return bits.groupBy("_block").agg(*[F.bit_or(f"_word_{i}").alias(f"_word_{i}") for i in range(BLOCK_WORDS)])


def in_list(rows: DataFrame, key: str, listed: DataFrame, listed_key: str) -> DataFrame:
    """``rows`` with a boolean column ``_listed``: whether the key is in the list. Null keys are not.

    Only rows that pass the Bloom filter meet the list itself, which is sent to all tasks up to ``SENT_KEYS`` keys;
    for a longer list they are shuffled.
    """
    keys = listed.select(F.col(listed_key).alias("_key")).where("_key IS NOT NULL").distinct()
    blocks = 1
    count = keys.count()
    wanted = count * BITS_PER_URL / (64 * BLOCK_WORDS)
    while blocks < min(wanted, MOST_BLOCKS):
        blocks *= 2
    probed = (rows.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)))
              .join(F.broadcast(bloom_blocks(keys, "_key", blocks)), "_block", "left"))
    passes = F.col(key).isNotNull()
    for i, mask in enumerate(_masks(key)):
        passes = passes & F.coalesce(F.col(f"_word_{i}").bitwiseAND(mask) == mask, F.lit(False))
    probed = probed.withColumn("_listed", passes).select(*rows.columns, "_listed")
    keys = F.broadcast(keys) if count <= SENT_KEYS else keys
    exact = probed.where("_listed").drop("_listed").join(keys, F.col(key) == F.col("_key"), "left")
    return (exact.withColumn("_listed", F.col("_key").isNotNull()).drop("_key")
            .unionByName(probed.where("NOT _listed")))


def rule_for(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none fits."""
    fitting = [F.when(((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path)),
                      F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                               F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<length: int, rule: string, verdict: string>")


def judge_urls(pages: DataFrame, listed: DataFrame, page_id: str = "page_id", url: str = "url", listed_url: str = "url",
               rules: tuple[UrlRule, ...] = DEFAULT_RULES) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every page.

    The longest fitting rule decides; a page that no rule fits is blocked if its canonical URL is that of a
    listed URL. Null URLs and URLs without a host are allowed, as nothing can list them.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"),
                        canonical_url(url).alias("canonical"))
    marked = in_list(rows, "canonical", listed.select(canonical_url(listed_url).alias("canonical")), "canonical")
    rule = rule_for(F.col("host"), F.col("path"), rules)
    return marked.select("page_id", "host", "path", rule["rule"].alias("rule"), F.coalesce(
        rule["verdict"], F.when(F.col("_listed"), "block").otherwise("allow")).alias("verdict"))
