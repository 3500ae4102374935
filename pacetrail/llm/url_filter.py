"""URL filters: allow and block rules by host and path, then a list of blocked URLs.

The list may be long.  A blocked Bloom filter of it travels to every task and passes the few
pages that may be listed; only these meet the list itself in a hash join, which removes the
filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacetrail.llm.bloom import may_contain

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for addresses of the same page: no scheme, ``www.``, query, fragment or closing slash.

    Null for a null URL and for one without ``://``.
    """
    return F.when(url.contains("://"), F.concat(
        F.regexp_replace(host_of(url), r"^www\.|:(?:80|443)$", ""), F.regexp_replace(path_of(url), r"/+$", "")))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null.

    A rule is a host, ``/`` and the start of a path; it fits the host and all its subdomains.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], listed: DataFrame, blocks: int = 65536) -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict (allow or block).

    A page without a fitting rule is blocked if its canonical URL is that of a row of
    ``listed`` (column url).  The filter takes ``blocks`` * 8 bytes, 512 KB by default, good
    for half a million URLs; a longer list is as exact but sends more pages into the join.

    pages needs page_id and url; other columns are ignored.  Null URLs have an empty host and
    path and are allowed, repeated rows are judged singly, an empty list blocks nothing.
    """
    keys = listed.select(canonical(F.col("url")).alias("key")).where(F.col("key").isNotNull()).distinct()
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), canonical(F.col("url")).alias("key"))
    ruled = split.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules))
    tested = ruled.withColumn("maybe", F.col("fit").isNull() & may_contain(keys, F.col("key"), blocks))

    hits = tested.where("maybe").join(keys.withColumnRenamed("key", "listed"), F.col("key") == F.col("listed"), "left")
    judged = hits.withColumn("on_list", F.col("listed").isNotNull()).drop("listed").unionByName(
        tested.where(~F.col("maybe")).withColumn("on_list", F.lit(False)))
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce(
        F.col("fit.verdict"), F.when(F.col("on_list"), "block").otherwise("allow")).alias("verdict"))
