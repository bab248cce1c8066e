"""Allow or block pages by their URL.

Written rules decide first.  For all other pages a list of unwanted URLs
does: a blocked Bloom filter of the listed URLs, small enough for every
executor, passes the few possible hits on to an exact join.  All steps are
column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has at most this many blocks of 64 bits: 16 MB with their numbers.
MAX_BLOCKS = 1 << 20
BITS_PER_URL = 5

# (verdict, host, path): a rule fits the host and its subdomains where the path starts with the rule's.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for a page: no scheme, www, default port, fragment, tracking parameters or final slash."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), "^www[.]", ""), ":(80|443)$", "")
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref|fbclid|gclid)(=|$)")))
    return F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _block(url: str, blocks: int) -> Column:
    return F.expr(f"CAST(pmod(xxhash64({url}), {blocks}) AS INT)")


def _mask(url: str) -> Column:
    """BITS_PER_URL bits of a 64-bit block, from a second hash."""
    bits = [f"shiftleft(1L, CAST(shiftrightunsigned(xxhash64({url}, 1), {6 * i}) & 63 AS INT))" for i in range(BITS_PER_URL)]
    return F.expr(" | ".join(bits))


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """(block, bits) of all values in `listed.canonical`: never more than `blocks` rows."""
    return listed.groupBy(_block("canonical", blocks).alias("block")).agg(F.bit_or(_mask("canonical")).alias("bits"))


def with_rule(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Add rule and rule_verdict: the longest rule, as host and path together, that fits host and path; else null."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, host, path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[1:])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule = F.when(fits, host + path).otherwise(rule)
        verdict = F.when(fits, kind).otherwise(verdict)
    return pages.withColumns({"rule": rule, "rule_verdict": verdict})


def filter_urls(
    pages: DataFrame, listed_urls: DataFrame, rules: list[tuple[str, str, str]] = RULES, *, blocks: int = MAX_BLOCKS
) -> DataFrame:
    """page_id, url, host, path, rule and verdict ("allow" or "block") for every row of `pages`.

    `listed_urls` has one column url; nulls and repeats in it do no harm, and
    an empty list blocks nothing.  The longest fitting rule decides; without
    one, a page is blocked if its canonical URL is listed.  A null url, or one
    without ://, has an empty host and path and is allowed.  Repeated rows
    stay repeated.
    """
    listed = listed_urls.where("url IS NOT NULL").select(canonical(F.col("url")).alias("canonical")).distinct()
    judged = with_rule(
        pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")), rules
    ).withColumn("canonical", F.when(F.col("host") != "", canonical(F.col("url"))))
    # Bounded by `blocks`, whatever the length of the list.
    passed = (
        judged.withColumn("block", _block("canonical", blocks))
        .join(F.broadcast(bloom_blocks(listed, blocks)), "block", "left")
        .withColumn("possible", F.coalesce(F.col("rule").isNull() & (F.col("bits").bitwiseAND(_mask("canonical")) == _mask("canonical")), F.lit(False)))
    )
    # Only possible hits carry a key into the exact join.
    hits = passed.withColumn("key", F.when(F.col("possible"), F.col("canonical")))
    exact = hits.join(listed.withColumnRenamed("canonical", "key").withColumn("is_listed", F.lit(True)), "key", "left")
    verdict = F.coalesce("rule_verdict", F.when(F.col("is_listed"), "block").otherwise("allow"))
    return exact.select("page_id", "url", "host", "path", "rule", verdict.alias("verdict"))
