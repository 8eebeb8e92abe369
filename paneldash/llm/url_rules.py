"""Judge URLs by allow and block rules on hosts and path prefixes.

A URL is expanded into expressions, one for each suffix of its host joined
with each path prefix that ends in a slash. Expressions meet rules by an
equi-join on a short hash prefix; the full digest and the rule's whole path
then confirm the match, so a collision of short prefixes decides nothing.
Every step is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH_PREFIX_CHARS = 8


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, in
    lower case (A-Z only). Empty for a null URL or one without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _cut(text: str, mark: str, count: Column) -> Column:
    """The text before the count-th mark (after it, counted from the end, if negative)."""
    return F.call_function("substring_index", F.col(text), F.lit(mark), count)


def _keyed(df: DataFrame, host: str, prefix: str) -> DataFrame:
    """Add the digest of host and path prefix, and its short prefix."""
    return (df.withColumn("_digest", F.sha2(F.concat(F.col(host), F.col(prefix)), 256))
            .withColumn("_short", F.substring("_digest", 1, HASH_PREFIX_CHARS)))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has ``host``, ``path`` (starting with a slash) and ``verdict``.
    A rule fits its host and all subdomains where the URL's path starts with
    the rule's. Of the rules that fit, the longest wins; among equally long
    ones that with the longer host, then ``block`` before ``allow``. Without a
    rule, ``rule`` is null and the verdict is ``default``. Null or malformed
    URLs have an empty host and path and fit no rule. Repeated rows stay
    repeated; columns of ``urls`` with one of the four added names are replaced.
    Rules with a null host or path are ignored.
    """
    rules = (rules.select(F.translate("host", UPPER, LOWER).alias("_rule_host"),
                          F.col("path").alias("_rule_path"), F.col("verdict").alias("_verdict"))
             .where(F.col("_rule_host").isNotNull() & F.col("_rule_path").startswith("/")))
    rules = rules.withColumn("_stem", F.regexp_extract("_rule_path", r"(?s)^(.*/)", 1))
    # The deepest host and path that any rule names bound the expansion, so a
    # URL of ten thousand dots or slashes costs no more than the rules need.
    depth = rules.agg(F.max(F.size(F.split("_rule_host", r"\."))),
                      F.max(F.size(F.split("_stem", "/")) - 1)).first()
    labels, slashes = depth[0] or 0, depth[1] or 0

    judged = (urls.withColumn("_url", F.col(url)).drop("host", "path", "rule", "verdict")
              .withColumn("host", url_host(F.col("_url")))
              .withColumn("path", url_path(F.col("_url"))).drop("_url"))
    parts = (judged.select(F.col("host").alias("_host"), F.col("path").alias("_path")).distinct()
             .where((F.col("_host") != "") & F.col("_path").startswith("/")))
    suffixes = F.transform(F.sequence(F.lit(1), F.lit(max(labels, 1))),
                           lambda n: _cut("_host", ".", -n))
    prefixes = F.transform(F.sequence(F.lit(1), F.lit(max(slashes, 1))),
                           lambda n: F.concat(_cut("_path", "/", n), F.lit("/")))
    expressions = (parts
                   .withColumn("_suffix", F.explode(F.array_distinct(suffixes)))
                   .withColumn("_prefix", F.explode(F.array_distinct(prefixes)))
                   .where(F.col("_path").startswith(F.col("_prefix"))))
    fits = (_keyed(expressions, "_suffix", "_prefix")
            .join(_keyed(rules, "_rule_host", "_stem").withColumnRenamed("_digest", "_full"),
                  "_short")
            .where((F.col("_digest") == F.col("_full"))
                   & F.col("_path").startswith(F.col("_rule_path"))))
    rule = F.concat("_rule_host", "_rule_path")
    best = (fits.groupBy("_host", "_path")
            .agg(F.max(F.struct(F.length(rule).alias("size"), F.length("_rule_host").alias("host"),
                                F.col("_verdict").alias("verdict"), rule.alias("rule")))
                 .alias("_best")))
    return (judged.join(best, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")),
                        "left")
            .withColumn("rule", F.col("_best.rule"))
            .withColumn("verdict", F.coalesce("_best.verdict", F.lit(default)))
            .drop("_host", "_path", "_best"))
