"""Verdicts on URLs by rules on hosts and paths.

Each URL is expanded into pairs of a host suffix and a path prefix. Rules and
pairs meet on the first four bytes of their digests; whole digests then confirm
the match, and the longest rule that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.llm.stored import stored

#: Verdict, host and path of the crawl's rules.
CRAWL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
DEFAULT_VERDICT = "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws(" ", host, path), 256)


def judged_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """A row per page: ``page_id``, ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path``. A rule fits
    its host and all subdomains, if the URL's path starts with the rule's path.
    Of the rules that fit, that with the most characters wins, and block wins a
    tie. Where none fits, ``rule`` is null and the verdict is ``default``. A URL
    that is null or has no ``://`` has an empty host and path and fits no rule.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed = pages.select("page_id", F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER).alias("host"),
                          F.regexp_extract(url, pattern, 2).alias("path"))
    rules = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        "verdict", F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"))
    # Only suffixes and prefixes of the sizes that rules have can match one.
    shapes = rules.select(F.size(F.split("rule_host", r"\.")), F.length("rule_path")).distinct().collect()
    places = parsed.where("host <> ''").select("host", "path").distinct()
    pairs = places.select("host", "path", F.explode(F.array_distinct(F.array(*[
        F.when(F.length("path") >= length, _digest(F.substring_index("host", ".", -labels), F.substring("path", 1, length)))
        for labels, length in shapes] or [F.lit(None).cast("string")]))).alias("digest"))
    short = lambda: F.substring("digest", 1, 8).alias("short")
    known = rules.select(_digest(F.col("rule_host"), F.col("rule_path")).alias("digest"), F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("size"), (F.col("verdict") == "block").alias("blocks"),
        F.concat("rule_host", "rule_path").alias("rule"), "verdict").alias("found"))
    best = pairs.select("host", "path", "digest", short()).join(
        known.select(F.col("digest").alias("whole"), "found", short()), "short").where(
        F.col("digest") == F.col("whole")).groupBy("host", "path").agg(F.max("found").alias("found"))
    return parsed.join(stored(best, "url_rules"), ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def run_judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every URL of ``pages`` under the crawl's rules."""
    rules = spark.createDataFrame(CRAWL_RULES, "verdict string, host string, path string")
    return judged_urls(spark.read.parquet(f"{root}/pages.parquet"), rules)
