"""URL rules behind a blocked Bloom filter.

Rules list canonical keys: a host and a path prefix.  Every url is turned into
the keys that could list it (its host and parent domains, with each listed
prefix length of its path).  A Bloom filter split into blocks lets possible
hits pass; an exact join with the rules removes the false ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickyard.llm.common import ascii_lower

WORDS_PER_BLOCK = 4
RULES_PER_BLOCK = 16
#: Bounds the filter at about 10 MB, whatever the length of the rule list.
MAX_BLOCKS = 1 << 17


def host_of(url: Column) -> Column:
    """Between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """Behind the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bit(key: Column, word: int) -> Column:
    """The key's bit in one word of its block, as a mask."""
    place = F.pmod(F.xxhash64(key, F.lit(word)), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def bloom_filter(rules: DataFrame, blocks: int) -> DataFrame:
    """``block, w0..w3``: the filter's blocks that hold any key; at most ``blocks`` rows."""
    masks = [_bit(F.col("key"), w).alias(f"w{w}") for w in range(WORDS_PER_BLOCK)]
    return (
        rules.select(_block(F.col("key"), blocks).alias("block"), *masks)
        .groupBy("block")
        .agg(*(F.bit_or(f"w{w}").alias(f"w{w}") for w in range(WORDS_PER_BLOCK)))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict for every page by the longest rule that fits its url.

    ``rules`` has ``host, path, verdict``; a rule fits its host and all
    subdomains if the url's path starts with the rule's.  Of rules of equal
    length the one with the longer host wins; of one rule listed twice,
    ``block`` wins.  Returns ``page_id, host, path, rule, verdict``, one row
    per input row; ``rule`` is null and ``verdict`` the default where none fits
    (null urls too).
    """
    listed = rules.where("host is not null and verdict is not null").select(
        ascii_lower(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict"
    )
    listed = listed.withColumn("key", F.concat("rule_host", "rule_path"))
    facts = listed.agg(F.count("*").alias("n"), F.collect_set(F.length("rule_path")).alias("lengths")).first()
    blocks = 1
    while blocks * RULES_PER_BLOCK < facts["n"] and blocks < MAX_BLOCKS:
        blocks *= 2

    sites = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = F.split("host", r"\.", -1)
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.array(*(F.lit(n) for n in sorted(facts["lengths"]))).cast("array<int>")
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = (
        sites.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(parents).alias("rule_host"), prefixes.alias("prefixes"))
        .select("host", "path", "rule_host", F.explode("prefixes").alias("rule_path"))
        .withColumn("key", F.concat("rule_host", "rule_path"))
        .withColumn("block", _block(F.col("key"), blocks))
    )
    passed = keys.join(F.broadcast(bloom_filter(listed, blocks)), "block")
    for w in range(WORDS_PER_BLOCK):
        passed = passed.where(F.col(f"w{w}").bitwiseAND(_bit(F.col("key"), w)) != 0)
    best = F.max(F.struct(F.length("key"), F.length("rule_host"), "verdict", "key"))
    judged = (
        passed.select("host", "path", "rule_host", "rule_path")
        .join(listed, ["rule_host", "rule_path"])
        .groupBy("host", "path")
        .agg(best.alias("best"))
    )
    return sites.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
