"""Allow and block rules for URLs, matched by host suffix and path prefix.

Each URL is expanded into its host suffixes combined with its path prefixes. Expressions and rules
meet on a short hash first, so only a few bytes of most expressions are compared; then the full
digest must agree. Of several rules that fit, the longest one decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT_BITS = 32


def url_host(url: Column) -> Column:
    """What follows the first "://" up to "/", "?", "#" or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to "?", "#" or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge each row of `pages` (page_id, url) by `rules` (host, path, verdict).

    A rule fits its host and all subdomains if the URL's path starts with the rule's. Returns page_id,
    host, path, rule (host and path of the longest fitting rule, else null) and verdict (that rule's,
    else `default`). Null URLs and those without "://" have an empty host and fit no rule. If a rule
    is listed twice, "block" wins; null rules are left out.
    """
    known = (rules.where("host <> '' and path is not null and verdict is not null")
             .select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.length("path").alias("path_length"), "verdict")
             .groupBy("rule", "host_length", "path_length").agg(F.max("verdict").alias("verdict"))
             .select(_digest("rule", "host_length").alias("digest"), "rule", "path_length", "verdict")
             .withColumn("short", _short("digest")))
    lengths = [r[0] for r in known.select("path_length").distinct().orderBy("path_length").collect()]  # at most one per character of a path
    urls = pages.select("page_id", "url").distinct().withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: n <= F.length("path"))
    asked = (urls.where("host <> ''").select("page_id", "url", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
             .select("page_id", "url", F.concat("suffix", F.col("path")).alias("whole"), F.length("suffix").alias("suffix_length"),
                     F.explode("prefixes").alias("n"))
             .withColumn("expression", F.substring("whole", F.lit(1), F.col("suffix_length") + F.col("n")))
             .select("page_id", "url", _digest("expression", "suffix_length").alias("asked_digest")))
    hit = (asked.join(known, _short("asked_digest") == F.col("short")).where("asked_digest = digest")
           .groupBy("page_id", "url").agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule")).alias("hit"))
           .select(F.col("page_id").alias("hit_id"), F.col("url").alias("hit_url"), "hit"))
    rows = pages.select("page_id", "url")
    return (rows.join(hit, rows.page_id.eqNullSafe(hit.hit_id) & (rows.url == hit.hit_url), "left")
            .select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                    F.col("hit.rule").alias("rule"), F.coalesce("hit.verdict", F.lit(default)).alias("verdict")))


def _digest(expression: str, host_length: str) -> Column:
    """Digest of an expression, where its host ends included."""
    return F.sha2(F.concat_ws(" ", F.col(host_length).cast("string"), F.col(expression)), 256)


def _short(digest: str) -> Column:
    return F.substring(digest, 1, SHORT_BITS // 4)
