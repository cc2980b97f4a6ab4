"""Exact URL filtering with a cascade of Bloom filters.

The first filter encodes the listed hosts; the second those hosts of the corpus
that the first takes for listed by mistake; the third the listed ones that the
second catches by mistake, and so on until a filter makes no mistake. For every
host of the corpus, the first filter that does not know it then gives the exact
answer, from about ten bits per listed host and without a join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dwh.llm.bloom import Bloom, build_bloom
from transit_dwh.llm.store import stored

# Up to so many listed hosts a cascade is sent to every task (1.25 bytes each);
# longer lists are joined.
MOST_LISTED = 50_000_000

# Rules on (host, path): the longest one that fits an address decides.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
# Names of sites whose hosts are on the block list.
UNWANTED_SITES = ["ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm"]


def host_of(url: Column) -> Column:
    """What follows the first ://, A-Z lower-cased; empty without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def build_cascade(listed: DataFrame, others: DataFrame) -> list[Bloom]:
    """Filters that tell listed from other hosts. Both frames have one column host."""
    levels, encoded, tested = [], listed, others
    while (count := encoded.count()) or not levels:
        level = len(levels)
        levels.append(build_bloom(encoded, count, level))
        mistaken = stored(tested.where(levels[-1].may_hold(F.col("host"))), f"mistaken-{level}")
        encoded, tested = mistaken, encoded
    return levels


def is_listed(levels: list[Bloom], key: Column) -> Column:
    """Exact for every key that the cascade was built over."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        answer = F.when(levels[level].may_hold(key), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def flag_listed(pages: DataFrame, block_list: DataFrame) -> DataFrame:
    """Add `listed` to pages with a column host: whether block_list has that host.

    NULL hosts are not listed. Repeated and unseen entries of the list are harmless.
    """
    listed = block_list.select("host").where("host is not null").distinct()
    hosts = pages.select("host").where("host is not null").distinct()
    seen = stored(hosts.join(listed.withColumn("on_list", F.lit(True)), "host", "left"), "hosts")
    inside, outside = seen.where("on_list").select("host"), seen.where("on_list is null").select("host")
    if inside.count() > MOST_LISTED:
        marks = inside.withColumn("listed", F.lit(True))
        return pages.join(marks, "host", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    return pages.withColumn("listed", F.coalesce(is_listed(build_cascade(inside, outside), F.col("host")), F.lit(False)))


def deciding_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, else NULL."""
    text = verdict = F.lit(None).cast("string")
    for action, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        text = F.when(fits, F.lit(rule_host + rule_path)).otherwise(text)
        verdict = F.when(fits, F.lit(action)).otherwise(verdict)
    return text, verdict


def filter_urls(pages: DataFrame, block_list: DataFrame, rules=RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    Where no rule fits, pages of listed hosts are blocked and others allowed.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, verdict = deciding_rule(F.col("host"), F.col("path"), rules)
    by_list = F.when(F.col("listed"), F.lit("block")).otherwise(F.lit("allow"))
    return flag_listed(split, block_list).select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_list).alias("verdict")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the address of every page; hosts of unwanted sites are listed."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    host = host_of(F.col("url"))
    unwanted = F.arrays_overlap(F.split(host, r"\."), F.array(*map(F.lit, UNWANTED_SITES)))
    return filter_urls(pages, pages.where(unwanted).select(host.alias("host")))
