"""Filtering pages by URL: host and path rules, then a list of blocked addresses.

The list can be far larger than memory.  A blocked Bloom filter of bounded size
tells which pages may be on it; only those take part in the exact join.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One filter block is eight 64-bit words; a URL sets one bit in each.
WORDS = 8
URLS_PER_BLOCK = 32
MAX_BLOCKS = 1 << 17
TRACKING = "utm_[a-z]+|ref|fbclid|gclid"


def ascii_lower(c: Column) -> Column:
    return F.translate(c, ascii_uppercase, ascii_lowercase)


def url_part(url: Column, group: int) -> Column:
    """Part 1 (host) or 2 (path) of a URL; empty for a null or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling per address, or null where there is no host.

    The host is lower-cased without ``www.``, the path loses its last slash, and
    the fragment, tracking parameters and parameter order are dropped.
    """
    host = F.regexp_replace(ascii_lower(url_part(url, 1)), r"^www\.", "")
    query = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(f"^({TRACKING})(=|$)")))
    return F.when(host != "", F.concat(
        host, F.regexp_replace(url_part(url, 2), "/$", ""),
        F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as ``struct<verdict, rule>``, or null.

    A rule is (verdict, host, path).  It fits its host and all subdomains where the
    path starts with the rule's path.
    """
    chosen = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                     F.struct(F.lit(v).alias("verdict"), F.lit(h + p).alias("rule")))
              for v, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*chosen) if chosen else F.lit(None).cast("struct<verdict:string,rule:string>")


def _block(url: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(n_blocks))


def _bits(url: Column) -> list[Column]:
    """The one-bit masks that a URL sets in the words of its block."""
    h = F.xxhash64(url, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), k)
            for k in (F.shiftright(h, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(WORDS))]


def bloom_filter(listed: DataFrame, n_blocks: int) -> DataFrame:
    """The filter's non-empty blocks, from a table with one ``address`` column."""
    address = F.col("address")
    bits = [b.alias(f"w{i}") for i, b in enumerate(_bits(address))]
    return (listed.select(_block(address, n_blocks).alias("block"), *bits)
            .groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)]))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]],
               url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every page row.

    ``listed`` holds blocked URLs in its column ``url``; repeats and nulls in it are
    harmless.  Where no rule fits, a page is blocked if its canonical URL is listed.
    A null URL, or one without a host, is on no list and is allowed.
    """
    listed = listed.select(canonical(F.col("url")).alias("address")).where("address is not null").distinct()
    n_blocks = min(MAX_BLOCKS, 1 + listed.count() // URLS_PER_BLOCK)
    # At most MAX_BLOCKS rows of 72 bytes, however long the list is.
    blocks = F.broadcast(bloom_filter(listed, n_blocks).select(F.struct("*").alias("_bloom")))

    address = F.col("_address")
    ruled = (pages.drop("host", "path", "rule", "verdict")
             .withColumn("host", ascii_lower(url_part(F.col(url), 1)))
             .withColumn("path", url_part(F.col(url), 2))
             .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
             .withColumn("_address", F.when(F.col("_rule").isNull(), canonical(F.col(url)))))
    inside = F.lit(True)
    for i, bit in enumerate(_bits(address)):
        inside &= F.col(f"_bloom.w{i}").bitwiseAND(bit) != 0
    tested = (ruled.join(blocks, _block(address, n_blocks) == F.col("_bloom.block"), "left")
              .withColumn("_maybe", F.coalesce(address.isNotNull() & inside, F.lit(False)))
              .drop("_bloom"))
    found = (tested.where("_maybe")
             .join(listed.withColumnRenamed("address", "_listed"), address == F.col("_listed"), "left"))
    rest = tested.where("not _maybe").withColumn("_listed", F.lit(None).cast("string"))
    verdict = F.coalesce(F.col("_rule.verdict"),
                         F.when(F.col("_listed").isNotNull(), "block").otherwise("allow"))
    return (found.unionByName(rest).withColumn("rule", F.col("_rule.rule")).withColumn("verdict", verdict)
            .drop("_rule", "_address", "_maybe", "_listed"))
