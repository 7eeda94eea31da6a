"""Web addresses allowed or blocked by lists of address patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.exact_copies import folded
from tidecast.llm.tables import saved

# Rules for known addresses, as (verdict, pattern).
KNOWN_SITES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
# Kinds of hosts that are blocked unless a rule for known addresses says otherwise.
UNWANTED_HOSTS = (("block", "casino.*"), ("block", "*-casino.*"), ("block", "*-pills.*"), ("block", "porn.*"), ("block", "spam-*.*"))

WORD = r"[\p{L}\p{N}]"

# The same verdicts in DuckDB SQL, with every rule tried on every address.
URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id, coalesce(regexp_extract(url, '(?s)^.*?://([^/?#]*)([^?#]*)', ['host', 'path']), {'host': '', 'path': ''}) AS p FROM pages
), addresses AS (
    SELECT page_id, translate(p.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, p.path AS path FROM parts
), rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), best AS (
    SELECT page_id, max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule, max_by(verdict, length(rule_host || rule_path)) AS verdict
    FROM addresses JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path) GROUP BY page_id
)
SELECT page_id, host, path, rule,
    coalesce(verdict, CASE WHEN regexp_matches(host, '(^|\.)(casino\.|[^/]*-casino\.|[^/]*-pills\.|porn\.|spam-[^/]*\.)') THEN 'block' ELSE 'allow' END) AS verdict
FROM addresses LEFT JOIN best USING (page_id)
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of an address; both are empty if it has no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return folded(part(1)), part(2)


def rule_table(spark: SparkSession, *lists: Sequence[tuple[str, str]]) -> DataFrame:
    """Lists of (verdict, pattern) as a table (pattern, verdict, rank). Earlier lists take precedence."""
    rows = [F.struct(F.lit(p).alias("pattern"), F.lit(v).alias("verdict"), F.lit(len(lists) - i).alias("rank")) for i, rules in enumerate(lists) for v, p in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _expression(pattern: Column) -> Column:
    """The regular expression of a pattern, for a host followed by its path."""
    quoted = lambda text, gap: F.concat(F.lit(r"\Q"), F.replace(F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit("*"), F.lit(rf"\E{gap}\Q")), F.lit(r"\E"))
    host = F.substring_index(pattern, "/", 1)
    path = F.substring(pattern, F.length(host) + 1, F.length(pattern))
    return F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), quoted(folded(host), "[^/]*"), F.lit(r"(?=/|\z)"), quoted(path, ".*"))


def _literals(pattern: Column) -> Column:
    """The whole words that every address matching a pattern contains."""
    host = F.substring_index(pattern, "/", 1)
    path = F.substring(pattern, F.length(host) + 1, F.length(pattern))
    words = lambda text, end: F.regexp_extract_all(text, F.lit(rf"(?<!{WORD}|\*){WORD}++(?!\*{end})"), F.lit(0))
    return F.array_distinct(F.concat(words(folded(host), ""), words(path, r"|\z")))


def indexed_rules(rules: DataFrame, words: DataFrame) -> DataFrame:
    """Every rule under the one of its words that the fewest addresses hold, or under "" if it has none.

    ``words`` holds the words (column ``word``) of all addresses, once for each address.
    """
    listed = saved(rules.select("pattern", "verdict", "rank", F.explode_outer(_literals(F.col("pattern"))).alias("word")), "rule_words")
    seen = words.join(listed.select("word").distinct(), "word").groupBy("word").agg(F.count("*").alias("addresses"))
    counted = listed.join(seen, "word", "left").withColumn("rarity", F.struct(F.coalesce("addresses", F.lit(0)).alias("addresses"), F.coalesce("word", F.lit("")).alias("word")))
    chosen = counted.groupBy("pattern", "verdict", "rank").agg(F.min("rarity")["word"].alias("word"))
    return saved(chosen.withColumn("expression", _expression(F.col("pattern"))), "rule_index")


def judged(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge the address of every page: (page_id, host, path, rule, rank, verdict).

    A rule's pattern is a host and a path: it fits that host and its subdomains where the path
    begins like the rule's, and ``*`` stands for any text. An address is only tried against
    the rules indexed under one of its words. Of several fitting rules the highest rank counts,
    then the longest pattern, then the last in alphabetical order (and block before allow);
    without any, the verdict is ``otherwise`` and ``rule`` is null. One row per row of
    ``pages``, repeated ones included; null addresses, and those without ``://``, have an empty
    host and path. An empty table gives an empty result; other columns are not read.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    held = F.array_distinct(F.concat(F.regexp_extract_all("host", F.lit(f"{WORD}+"), F.lit(0)), F.regexp_extract_all("path", F.lit(f"{WORD}+"), F.lit(0)), F.array(F.lit(""))))
    words = rows.select("host", "path").distinct().select("host", "path", F.explode(held).alias("word"))
    # The index is a written table, so its size is known and a small one is broadcast.
    tried = words.join(indexed_rules(rules, words), "word").where(F.rlike(F.concat("host", "path"), F.col("expression")))
    best = tried.groupBy("host", "path").agg(F.max(F.struct("rank", F.length("pattern").alias("length"), "pattern", "verdict")).alias("best"))
    found = rows.join(best, ["host", "path"], "left")
    return found.select("page_id", "host", "path", F.col("best.pattern").alias("rule"), "best.rank", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
