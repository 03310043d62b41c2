"""Allow or block web addresses by host rules and by a list of addresses.

Rules name a host, with its subdomains, and the start of a path; they are
policy, short and written by hand.  The list can be long.  It is looked up
in two steps: a blocked Bloom filter, small enough to travel to every task,
passes the addresses that may be listed, and an exact hash join on those alone
removes the false hits.

The filter has at most MAX_BLOCKS words of 64 bits.  A list too long for that
makes it pass more addresses, never fewer, and the join still decides.

A null address, or one without `://`, has an empty host and path, fits no rule
and is never listed.  Repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 20
ADDRESSES_PER_BLOCK = 5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (verdict, host, path) of a rule.
Rule = tuple[str, str, str]


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or the end, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def canonical(url: Column) -> Column:
    """One form for addresses that lead to the same page; null if there is no host.

    Drops the scheme, a leading `www.`, the fragment, tracking parameters and
    a closing slash.
    """
    query = F.regexp_extract(_rest(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: ~p.rlike("^(utm_[a-z]*|ref|fbclid|gclid)=") & (p != ""))
    tail = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(kept), "&"))).otherwise("")
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), tail))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, else nulls."""
    ranked = sorted(rules, key=lambda r: (len(r[1]) + len(r[2]), len(r[1])), reverse=True)
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, rule_host, rule_path in reversed(ranked):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, says).otherwise(verdict)
    return name, verdict


def _place(address: Column, blocks: int) -> tuple[Column, Column]:
    """The filter word of an address, and the five bits that it sets there."""
    spread = F.xxhash64(address, F.lit(1))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(spread, 6 * i).bitwiseAND(63).cast("int")) for i in range(5)]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return F.pmod(F.xxhash64(address), F.lit(blocks)), mask


def _filter_words(addresses: DataFrame, blocks: int) -> DataFrame:
    block, mask = _place(F.col("address"), blocks)
    return addresses.select(block.alias("block"), mask.alias("mask")).groupBy("block").agg(F.bit_or("mask").alias("set_bits"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], listed: DataFrame) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and whether its address is listed.

    `listed` has a column `url` of blocked addresses.  A rule's verdict counts
    before the list's.
    """
    addresses = listed.select(canonical(F.col("url")).alias("address")).filter("address IS NOT NULL").distinct()
    blocks = min(MAX_BLOCKS, addresses.count() // ADDRESSES_PER_BLOCK + 1)
    words = F.broadcast(_filter_words(addresses, blocks))  # at most MAX_BLOCKS rows of two numbers

    page = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), canonical(F.col("url")).alias("address"))
    block, mask = _place(F.col("address"), blocks)
    probed = page.withColumn("block", block).withColumn("mask", mask).join(words, "block", "left")
    may_be_listed = F.coalesce(F.col("set_bits").bitwiseAND(F.col("mask")) == F.col("mask"), F.lit(False)) & F.col("address").isNotNull()

    exact = addresses.withColumn("listed", F.lit(True))
    hits = probed.filter(may_be_listed).join(exact, "address", "left")
    misses = probed.filter(~may_be_listed).withColumn("listed", F.lit(False))
    both = hits.select("page_id", "host", "path", "listed").unionByName(misses.select("page_id", "host", "path", "listed"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    is_listed = F.coalesce("listed", F.lit(False))
    return both.select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(is_listed, "block").otherwise("allow")).alias("verdict"),
        is_listed.alias("listed"),
    )
