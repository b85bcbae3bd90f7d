"""Allow and block rules on URLs, matched by hash.

A rule names a host and a path; it fits that host, all its subdomains and every path that starts
with the rule's. Each URL is expanded into all its host suffixes combined with all its path prefixes
that end in a slash, as deep as any rule goes, so a fitting rule equals one of the expressions.
Expressions and rules meet in an equi-join on a short prefix of their digests, small enough to keep
for very large rule sets; the full digests then confirm the match, and the longest fitting rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8  # hexadecimal digits of the digest that the join compares


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column, labels_most: int, slashes_most: int) -> Column:
    """Host suffixes of up to ``labels_most`` labels with path prefixes of up to ``slashes_most`` slashes."""
    labels, parts = F.split(host, r"\.", -1), F.split(path, "/", slashes_most + 1)
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(labels_most))),
                           lambda i: F.concat_ws(".", F.slice(labels, -i, i)))
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                           lambda i: F.concat(F.concat_ws("/", F.slice(parts, 1, i)), F.lit("/")))
    prefixes = F.when(path.contains("/"), prefixes).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    ``rules`` has ``host`` (lower case), ``path`` (starts and ends with a slash) and ``action``
    (allow or block). ``rule`` is the longest that fits, written as host and path; pages without one
    get ``default`` and a null rule. Of two rules that are the same but for their action, block wins.
    A null URL or one without ``://`` has an empty host and path, and no rule fits it. Every page
    stays, repeated ones too.

    Each distinct host and path is judged once, so a page that stands in many rows adds no matches.
    """
    expression = F.concat("host", "path")
    listed = rules.where(F.col("host").isNotNull() & F.col("path").endswith("/")).groupBy(
        expression.alias("rule")).agg(F.max("action").alias("action"))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    listed = listed.withColumn("rule_digest", digest(F.col("rule"))).withColumn(
        "short", F.substring("rule_digest", 1, PREFIX_DIGITS))

    # No rule equals an expression with more labels or slashes than the deepest rule has.
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.", -1))), F.max(F.size(F.split("path", "/", -1)) - 1)).first()
    labels_most, slashes_most = (max(1, n or 1) for n in deepest)

    split = pages.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    places = split.select("host", "path").distinct()
    expanded = places.select("host", "path", F.explode(_expressions(F.col("host"), F.col("path"), labels_most, slashes_most)).alias("e"))
    hashed = expanded.select("host", "path", digest(F.col("e")).alias("digest")).withColumn(
        "short", F.substring("digest", 1, PREFIX_DIGITS))
    fitting = hashed.join(listed, "short").where(F.col("digest") == F.col("rule_digest"))
    best = fitting.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("size"), "rule", "action")).alias("_best"))
    # The further key makes Spark shuffle both sides for the join, so it can split a very common URL.
    key = F.xxhash64("host", "path").alias("_key")
    judged = split.drop("rule", "verdict").select("*", key).join(
        best.select("*", key), ["_key", "host", "path"], "left").drop("_key")
    return judged.withColumn("rule", F.col("_best.rule")).withColumn(
        "verdict", F.coalesce("_best.action", F.lit(default))).drop("_best")
