"""Allow and block rules for page addresses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRAWL_RULES = [
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
    ("allow", "com/fr/"), ("block", "com/de/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the path, query or fragment, in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to the query or fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def _tokens(host: Column, segments: Column) -> Column:
    """Host labels and path segments; the empty token stands for "any address"."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("."), x)),
                                     F.transform(segments, lambda x: F.concat(F.lit("/"), x))))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per rule: text, verdict, regular expression over host and path, and the
    literal tokens that every fitting address contains.  A rule is a host, which also covers
    its subdomains, followed by the start of a path in which ``*`` stands for any text."""
    frame = spark.createDataFrame(list(rules), "verdict string, rule string")
    host, path = F.regexp_extract("rule", r"^([^/]*)", 1), F.regexp_extract("rule", r"^[^/]*(.*)$", 1)
    quoted = lambda c: F.regexp_replace(c, r"([\\.\[\]{}()+?^$|])", r"\\$1")
    whole = F.split(path, "/")
    whole = F.filter(F.slice(whole, 1, F.greatest(F.size(whole) - 1, F.lit(0))), lambda x: ~x.contains("*"))
    return frame.select(
        "rule", "verdict",
        F.concat(F.when(host == "", F.lit("^[^/]*")).otherwise(F.concat(F.lit(r"^(?:[^/]*\.)?"), quoted(host))),
                 F.regexp_replace(quoted(path), r"\*", ".*")).alias("pattern"),
        F.when(host == "", F.array(F.lit(""))).otherwise(_tokens(host, whole)).alias("tokens"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Give every page the verdict of the longest rule that fits its address.

    Each rule is filed under the one of its literal tokens that the fewest addresses contain.
    An address fetches the rules filed under its own tokens, and only those run their regular
    expression.  Among fitting rules the longest text wins; on equal length ``block`` wins,
    then the larger text.

    Returns ``id_col, host, path, rule, verdict``, one row per input row, repeated rows
    included.  Null addresses and addresses without ``://`` have an empty host and path; where
    no rule fits, ``rule`` is null and ``verdict`` is ``default``.
    """
    parsed = pages.select(F.col(id_col), F.col(url_col).alias("_url"), url_host(F.col(url_col)).alias("host"),
                          url_path(F.col(url_col)).alias("path"))
    places = parsed.groupBy("host", "path").agg(F.count("*").alias("_n"))
    tokens = places.select("host", "path", F.explode(_tokens(F.col("host"), F.split("path", "/"))).alias("token"))
    literals = rules.select("rule", "verdict", "pattern", F.explode("tokens").alias("token"))
    seen = tokens.join(literals.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("n"))
    index = (literals.join(seen, "token", "left")
             .groupBy("rule", "verdict", "pattern")
             .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token")).alias("rarest"))
             .select("rule", "verdict", "pattern", F.col("rarest.token").alias("token")))
    best = (tokens.join(index, "token")
            .where(F.expr("rlike(concat(host, path), concat('(?s)', pattern))"))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("size"), (F.col("verdict") == "block").alias("block"),
                                "rule", "verdict")).alias("best")))
    return (parsed.join(best, ["host", "path"], "left")
            .select(id_col, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of the crawl rules for every row of ``pages``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rule_table(spark, CRAWL_RULES))
