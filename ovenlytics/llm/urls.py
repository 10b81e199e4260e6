"""URL filtering by host and path rules.

A rule names a host and the start of a path.  It fits a URL whose host is the rule's or one of
its subdomains and whose path starts with the rule's; of several fitting rules the longest
decides.  Each URL is expanded into the host suffixes and path prefixes that a rule could be
filed under; these meet the rules in an equality join on the first bits of a digest, and the
full digest, then the rule itself, confirm each match.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenlytics.llm.tables import column, others
from ovenlytics.sources.tables import table_path


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str  # "allow" or "block"


STANDARD_RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

PREFIX_DIGITS = 8  # hexadecimal digits of the digest that the join compares first
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path (before ``?`` and ``#``); both
    are empty for a null or for text without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, "://([^/?#]*+)([^?#]*+)", k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = STANDARD_RULES, url: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` (host and path joined, null if
    none fits) and the ``verdict`` (the rule's, else ``default``).

    One row comes back per input row, repeated rows included; input columns of these four
    names are replaced.  Between equally long rules a blocking one wins.  The number of labels
    and slashes that rules use bounds the expansion, so very long URLs stay cheap.
    """
    spark = pages.sparkSession
    rules = [Rule(host.translate(str.maketrans(_UPPER, _LOWER)), path, verdict) for host, path, verdict in rules]
    keep = others(pages, ["host", "path", "rule", "verdict"])
    host, path = url_parts(column(url).cast("string"))
    parts = pages.select(F.struct(F.lit(0).alias("_"), *[column(c) for c in keep]).alias("row"),
                         host.alias("host"), path.alias("path"))
    result = [*[F.col("row").getField(c).alias(c) for c in keep], "host", "path", "rule",
              F.coalesce("verdict", F.lit(default)).alias("verdict")]
    if not rules:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")}).select(*result)

    # A rule is filed under its host and its path up to the last slash.
    listed = spark.createDataFrame(rules, "rule_host string, rule_path string, rule_verdict string").withColumn(
        "digest", F.sha2(F.concat("rule_host", F.lit("\n"), F.regexp_extract("rule_path", "(?s)^(.*/)?", 0)), 256))
    listed = listed.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))

    labels = max(r.host.count(".") + 1 for r in rules)
    depth = max(r.path.count("/") for r in rules)
    hosts = F.array_distinct(F.array(*[F.substring_index("host", ".", -k) for k in range(1, labels + 1)]))
    paths = F.array_compact(F.array(F.lit(""), *[
        F.when(_slashes(F.col("path")) >= k, F.concat(F.substring_index("path", "/", k), F.lit("/")))
        for k in range(1, depth + 1)]))
    expressions = (parts.select("host", "path").distinct()
                   .withColumn("host_part", F.explode(hosts)).withColumn("path_part", F.explode(paths))
                   .select("host", "path", F.sha2(F.concat("host_part", F.lit("\n"), "path_part"), 256).alias("full"))
                   .withColumn("prefix", F.substring("full", 1, PREFIX_DIGITS)))
    best = (expressions.join(listed, "prefix")
            .where((F.col("full") == F.col("digest")) & F.col("path").startswith(F.col("rule_path")))
            .groupBy("host", "path")
            .agg(F.max(F.struct((F.length("rule_host") + F.length("rule_path")).alias("length"),
                                (F.col("rule_verdict") == "block").alias("blocks"),
                                F.concat("rule_host", "rule_path").alias("rule"),
                                F.col("rule_verdict").alias("verdict"))).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))
    return parts.join(best, ["host", "path"], "left").select(*result)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the standard rules allow and which they block."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    return judge_urls(pages.select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
