"""Judge URLs by a list of host and path rules of any length.

A rule names a host and the beginning of a path.  It fits the host and all its
subdomains where the URL's path starts with the rule's, and the longest fitting
rule decides (then the one with the longer host, then ``block``).  URLs that no
rule fits are allowed.

A URL asks for its host and every domain above it.  A blocked Bloom filter of the
list, one 64-bit word for each block, passes the hosts that may be listed, and an
exact join removes its false positives.  A listed host tells how long its rules'
paths are; the URL's path is cut to these lengths, and the cuts pass the same filter
and a second exact join.  Work so depends on a host's own rules, not on the length of
the list.  The filter has at most ``MAX_BLOCKS`` words, so it is broadcast at any
length of the list.

Null URLs and those without ``://`` have an empty host and path, and no rule.  Rules
with a null host or path fit nothing, and repeated rules are one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 4
BITS_PER_KEY = 5
MAX_BLOCKS = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def key_bits(key: Column) -> Column:
    """A word with the bits that a key sets in its block."""
    word = F.lit(0).cast("bigint")
    for i in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(key, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return word


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter's words by ``block``, of a table with the listed keys ``k``."""
    return keys.groupBy(F.pmod("k", F.lit(blocks)).alias("block")).agg(F.bit_or(key_bits(F.col("k"))).alias("word"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """The ``keep`` columns, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A result
    replaces a kept column of the same name.
    """
    rules = rules.where("host is not null and path is not null").select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict"
    )
    rules = rules.distinct()
    hosts = rules.groupBy("rule_host").agg(F.collect_set(F.length("rule_path")).alias("lengths"))
    keys = rules.select(F.xxhash64("rule_host", "rule_path").alias("k")).union(hosts.select(F.xxhash64("rule_host")))
    size = hosts.agg(F.count("*").alias("n"), F.max(labels(F.col("rule_host"))).alias("deepest")).first()
    blocks = min(MAX_BLOCKS, (rules.count() + size.n) // KEYS_PER_BLOCK + 1)
    words = F.broadcast(bloom_filter(keys, blocks))
    keep = tuple(c for c in keep if c not in ("host", "path", "rule", "verdict"))
    names = [f"_k{i}" for i in range(len(keep))]
    seen = pages.select(
        *[pages[f"`{c}`"].alias(n) for c, n in zip(keep, names)],
        url_host(pages[f"`{url}`"]).alias("host"),
        url_path(pages[f"`{url}`"]).alias("path"),
    )
    # Equal rows are judged once and come back as often as they were.
    seen = seen.groupBy(*names, "host", "path").agg(F.count("*").cast("int").alias("times"))

    def maybe_listed(rows: DataFrame, *key: str) -> DataFrame:
        """Drop rows whose key isn't listed, by the filter; ``part`` 0 stands for the URL itself and stays."""
        rows = rows.withColumn("k", F.xxhash64(*key))
        rows = rows.withColumn("block", F.pmod("k", F.lit(blocks))).join(words, "block", "left")
        listed = key_bits(F.col("k")).bitwiseAND(F.col("word")) == key_bits(F.col("k"))
        return rows.where((F.col("part") == 0) | F.coalesce(listed, F.lit(False))).drop("k", "block", "word")

    deepest = F.when(F.col("host") == "", 0).otherwise(F.least(labels(F.col("host")), F.lit(size.deepest or 0)))
    asked = seen.withColumn("part", F.explode(F.sequence(F.lit(0), deepest)))
    above = F.when(F.col("part") == 0, F.col("host")).otherwise(F.expr("substring_index(host, '.', -part)"))
    asked = maybe_listed(asked.withColumn("h", above), "h")
    known = asked.join(hosts, (F.col("part") > 0) & (F.col("h") == F.col("rule_host")), "left").drop("rule_host")
    fitting = F.filter("lengths", lambda m: m <= F.length("path"))
    cuts = F.when(F.col("part") == 0, F.array(F.lit(0))).otherwise(F.coalesce(fitting, F.array().cast("array<int>")))
    passed = known.withColumn("cut", F.explode(cuts)).withColumn("p", F.expr("substring(path, 1, cut)"))
    passed = maybe_listed(passed, "h", "p")
    exact = (F.col("part") > 0) & (F.col("h") == F.col("rule_host")) & (F.col("p") == F.col("rule_path"))
    length = F.length("rule_host") + F.length("rule_path")
    found = F.when(
        F.col("rule_host").isNotNull(),
        F.struct(length, F.length("rule_host"), F.col("verdict").alias("verdict"), F.concat("rule_host", "rule_path").alias("rule")),
    )
    judged = (
        passed.join(rules, exact, "left")
        .groupBy(*names, "host", "path", "times")
        .agg(F.max(found).alias("found"))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("times"))))
    )
    return judged.select(
        *[F.col(n).alias(c) for c, n in zip(keep, names)],
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit("allow")).alias("verdict"),
    )
