"""URL filters: host and path rules, and a list of unwanted pages.

Rules decide where one fits; the longest wins. The other URLs are looked up in the
list under their canonical form. A blocked Bloom filter of the list first sets
aside what is surely not listed, so only possible hits are shuffled to the exact
join that removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm import bloom

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that say where a visitor came from, not which page is shown.
TRACKING = "utm_[a-z]+|ref|fbclid|gclid"


def host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One form for the addresses of a page; null without a host.

    Scheme, ``www.``, default ports, fragments, tracking parameters, index pages
    and a final slash are dropped.
    """
    name = F.regexp_replace(F.regexp_replace(host(url), r"^www\.", ""), r":(80|443)$", "")
    place = F.regexp_replace(F.regexp_replace(path(url), r"/index\.html?$", "/"), r"/+$", "")
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^({TRACKING})(=|$)"))
    rest = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(kept), "&"))).otherwise("")
    return F.when(name != "", F.concat(name, place, rest))


def rule_for(hosts: Column, paths: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule is written host/path. It fits its host and all subdomains, if the path
    starts with the rule's. ``rules`` becomes one expression, so it is meant for
    hundreds of rules, not for lists of pages.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        same = (hosts == name) | hosts.endswith(f".{name}")
        fits = F.when(same & paths.startswith(slash + start), F.lit(rule)).otherwise(fits)
    return fits


def judge(pages: DataFrame, rules: dict[str, str], listed: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    ``rules`` maps a rule to ``allow`` or ``block``; ``listed`` has the URLs of
    unwanted pages in the column url, repeated or null as may be. A page that no
    rule fits is blocked if its canonical URL is listed, and allowed otherwise; so
    is a page whose URL is null or has no host.
    """
    url = F.col("url")
    read = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), canonical(url).alias("address"))
    ruled = read.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, what in rules.items():
        verdict = F.when(F.col("rule") == rule, what).otherwise(verdict)
    columns = ["page_id", "host", "path", "rule"]
    addresses = listed.select(canonical(F.col("url")).alias("listed")).where("listed is not null").distinct()
    listing = bloom.build(addresses, "listed")
    # a ruled page has no address to look up
    open_pages = ruled.withColumn("address", F.when(F.col("rule").isNull(), F.col("address")))
    possible = bloom.may_hold(open_pages, "address", listing).join(addresses, F.col("address") == F.col("listed"), "left")
    others = bloom.cannot_hold(open_pages, "address", listing)
    return (possible.select(*columns, F.when(F.col("listed").isNull(), "allow").otherwise("block").alias("verdict"))
            .unionByName(others.select(*columns, F.coalesce(verdict, F.lit("allow")).alias("verdict"))))
