"""Allow or block URLs by rules, running a rule's pattern only where its rarest word occurs.

A rule is a host with a path prefix (``example.com/de/``), which fits the host and all its
subdomains, or a pattern that begins with ``*``; in both, ``*`` stands for any characters.
Each rule is indexed under the one of its whole words that the fewest URLs contain. The
words of a URL then fetch the few rules that could fit, and only those run as regular
expressions. Rules without a whole word are tried on every URL.

Among the fitting rules the longest host rule decides; without one, the longest pattern;
without either, the URL is allowed. URLs that are null or lack ``://`` have an empty host
and path and fit no rule. Repeated rows are judged alike, and all columns are kept; the
result columns replace those of the same names.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steerage.llm.text import unused_name


class UrlRule(NamedTuple):
    text: str
    verdict: str


SITE_RULES = (
    UrlRule("net/", "block"),
    UrlRule("example.net/en/", "allow"),
    UrlRule("example.com/de/", "block"),
    UrlRule("org/fr/", "allow"),
)
#: Advertising, session and spam pages, wherever they are.
PATTERN_RULES = tuple(
    UrlRule(text, "block")
    for text in (
        "*/ads/*",
        "*/adserver/*",
        "*/banners/*",
        "*/cgi-bin/*",
        "*/login/*",
        "*/cart/*",
        "*/wp-admin/*",
        "*.doubleclick.*",
        "*.casino.*",
        "*.cheap-pills.*",
    )
)
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD = "[a-z0-9]+"


def _whole_words(rule: str) -> list[str]:
    """The words of a rule that stand as whole words in every URL that it fits."""
    text = rule.lower()
    return [
        m[0]
        for m in re.finditer(_WORD, text)
        if m.end() < len(text) and text[m.end()] != "*" and (m.start() == 0 or text[m.start() - 1] != "*")
    ]


def _expression(rule: str) -> str:
    """A Java pattern over the host, path and rest of a URL."""
    start = "(?s)^" if rule.startswith("*") else r"(?s)^(?:[^/?#]*\.)?"
    return start + ".*".join(rf"\Q{part}\E" if part else "" for part in rule.split("*"))


def _lower(text: Column) -> Column:
    return F.translate(text, _ALPHABET, _ALPHABET.lower())


def _after_marker(url: str) -> Column:
    marker = F.instr(F.col(url), "://")
    return F.when(marker > 0, F.substr(F.col(url), marker + F.lit(3))).otherwise("")


def url_parts(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty without a ``://``."""
    rest = _after_marker(url)
    return df.withColumns(
        {"host": _lower(F.regexp_extract(rest, "^[^/?#]*", 0)), "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)}
    )


def judge_urls(df: DataFrame, rules: tuple[UrlRule, ...], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the deciding host ``rule``, the deciding ``pattern`` and the ``verdict``.

    The rule table is as long as ``rules``, which the caller holds, so it is broadcast.
    """
    spark = df.sparkSession
    address = unused_name(df, "_address")
    rest = F.regexp_extract(_after_marker(url), "(?s)^[^/?#]*(.*)", 1)
    host = _lower(F.regexp_extract(_after_marker(url), "^[^/?#]*", 0))
    parsed = url_parts(df.withColumn(address, F.concat(host, rest)), url)
    addresses = parsed.select(F.col(address).alias("_address")).filter("_address != ''")
    # The empty word stands for every URL, for rules that have no whole word.
    words = addresses.select(
        "_address",
        F.explode(
            F.array_union(F.array(F.lit("")), F.regexp_extract_all(_lower("_address"), F.lit(f"({_WORD})"), 1))
        ).alias("_word"),
    )
    table = spark.createDataFrame(
        [
            (rule.text, rule.verdict, _expression(rule.text), rule.text.startswith("*"), _whole_words(rule.text) or [""])
            for rule in rules
        ],
        "_rule string, _verdict string, _expression string, _anywhere boolean, _words array<string>",
    ).withColumn("_word", F.explode("_words"))
    frequency = (
        words.join(F.broadcast(table.select("_word").distinct()), "_word")
        .groupBy("_word")
        .agg(F.count(F.lit(1)).alias("_urls"))
    )
    index = (
        table.join(frequency, "_word", "left")
        .groupBy("_rule", "_verdict", "_expression", "_anywhere")
        .agg(F.min_by("_word", F.struct(F.coalesce("_urls", F.lit(0)), "_word")).alias("_word"))
    )
    fits = (
        words.join(F.broadcast(index), "_word")
        .filter(F.expr("_address rlike _expression"))
        .groupBy("_address")
        .agg(
            F.max(F.struct(~F.col("_anywhere"), F.length("_rule"), "_rule", "_verdict", "_anywhere")).alias("_best")
        )
    )
    found = unused_name(parsed, "_best")
    best = F.col(found)
    return parsed.join(fits.toDF(address, found), address, "left").withColumns(
        {
            "rule": F.when(~best["_anywhere"], best["_rule"]),
            "pattern": F.when(best["_anywhere"], best["_rule"]),
            "verdict": F.coalesce(best["_verdict"], F.lit("allow")),
        }
    ).drop(address, found)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every crawled page, to decide which pages enter the corpus."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, SITE_RULES + PATTERN_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "pattern"
    )
