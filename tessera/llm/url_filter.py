"""Allow and block rules for web pages, carried over to pages that are the same under another
address.

Redirects and canonical links tie addresses together. A page that no rule fits takes the decision
of its group: allowed if an address of the group is allowed by a rule, else blocked if one is
blocked, else allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"
_ADDRESS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def host_of(url: Column) -> Column:
    host = F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule], value=lambda rule: rule.name) -> Column:
    """``value`` of the longest rule that fits, an allowing one before a blocking one as long."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.verdict == ALLOW, r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.lit(value(rule))).otherwise(out)
    return out


def address(url: Column) -> Column:
    """What spellings of one address have in common: host without ``www.``, path without a last
    slash, query without tracking parameters; null if there is no host."""
    query = F.regexp_replace(F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1), r"(?:\A|&)(?:utm_[^&=]*|gclid|fbclid)(?:=[^&]*)?", "")
    host = F.regexp_replace(host_of(url), r"\Awww\.", "")
    path = F.regexp_replace(path_of(url), r"/+\z", "")
    return F.when(host != "", F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def page_links(pages: DataFrame) -> DataFrame:
    """The addresses ``a`` of a page and ``b`` that it names as its canonical form or redirects to."""
    tag = r"(?is)<(?:link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref|meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl)\s*=\s*[\"']?([^\"'\s>]+)"
    target = F.explode(F.regexp_extract_all("html", F.lit(tag), F.lit(1)))
    found = pages.where("html IS NOT NULL AND url IS NOT NULL").select("url", target.alias("target"))
    site = F.concat(F.lit("http://"), host_of(F.col("url")))
    whole = (
        F.when(F.col("target").contains("://"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(F.lit("http:"), F.col("target")))
        .when(F.col("target").startswith("/"), F.concat(site, F.col("target")))
        .otherwise(F.concat(site, F.regexp_replace(path_of(F.col("url")), r"[^/]*\z", ""), F.col("target")))
    )
    return found.select(address(F.col("url")).alias("a"), address(whole).alias("b"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (the one that decides, or null) and ``verdict`` for
    every row of ``pages`` (``page_id``, ``url``, ``html``; other columns are ignored), repeated rows
    included. A url that is null or has no ``://`` has an empty host and path, fits no rule, belongs
    to no group and is allowed."""
    decided = lambda host, path: rule_for(host, path, rules, lambda rule: rule.verdict)
    links = page_links(pages).where("a IS NOT NULL AND b IS NOT NULL").distinct().checkpoint()
    roots = connected_components(links)
    url, shown = F.col("url"), F.concat(F.lit("http://"), F.col("address"))
    pages = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("address"))
    ruled = pages.select("address", decided(F.col("host"), F.col("path")).alias("verdict"))
    # Addresses that only links name can be under a rule too.
    named = links.select(F.explode(F.array("a", "b")).alias("address"))
    known = ruled.unionByName(named.select("address", decided(host_of(shown), path_of(shown)).alias("verdict")))
    flags = (F.max(F.col("verdict") == ALLOW).alias("allowed"), F.max(F.col("verdict") == BLOCK).alias("blocked"))
    by_address = known.where("address IS NOT NULL").groupBy("address").agg(*flags)
    rooted = by_address.join(roots.withColumnRenamed("node", "address"), "address", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "address"))
    groups = rooted.groupBy("root").agg(F.max("allowed").alias("allowed"), F.max("blocked").alias("blocked"))
    group_verdict = F.when(F.col("allowed"), ALLOW).when(F.col("blocked"), BLOCK).otherwise(ALLOW)
    aliases = rooted.select("address", "root").join(groups, "root").select("address", group_verdict.alias("group_verdict"))
    rule, own = rule_for(F.col("host"), F.col("path"), rules), decided(F.col("host"), F.col("path"))
    return pages.join(aliases, "address", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(own, "group_verdict", F.lit(ALLOW)).alias("verdict")
    )
