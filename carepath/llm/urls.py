"""URL filtering by pattern rules that are indexed by their rarest literal token.

A rule is a host and the start of a path, such as ``example.org/blog/``; ``*``
in the path stands for any characters. It fits the host and its subdomains.
A rule without a slash, such as ``casino`` or ``link-farm``, fits hosts that
hold it as whole tokens; it decides only where no host rule fits.
Each rule is filed under the one of its literal tokens that the URLs hold least
often. A URL's tokens fetch the rules filed under them, and only those run
their regular expression. Of the rules that fit, the longest decides.

A null URL, or one without ``://``, has an empty host and path and fits no
rule. Repeated URLs are judged once and all get the verdict.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Rule = tuple[str, str]
"""Verdict and pattern."""

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_tokens(text: Column) -> Column:
    """Distinct runs of ASCII letters and digits."""
    return F.array_distinct(F.split(text, "[^0-9A-Za-z]+"))


def rule_regex(pattern: str) -> str:
    """The expression that a fitting URL's host and path begin with."""
    if re.fullmatch("[0-9a-z]+(-[0-9a-z]+)*", pattern):
        return rf"^(?:[^/]*[^0-9A-Za-z/])?{pattern}(?![0-9A-Za-z])"
    host, slash, path = pattern.partition("/")
    if not slash or not re.search("[0-9a-z]", host) or "*" in host:
        raise ValueError(f"a rule is a lower-case host and the start of a path, not {pattern!r}")
    literal = lambda s: re.sub(r"([^0-9A-Za-z/])", r"\\\1", s)
    return r"(?s)^(?:[^/]*\.)?" + literal(host) + "/" + ".*".join(map(literal, path.split("*")))


def rule_tokens(pattern: str) -> list[str]:
    """Tokens that every fitting URL holds whole: those with a separator on both sides in the rule."""
    ended = pattern if "/" in pattern else f"{pattern}/"  # host words end at a separator
    return sorted(set(re.findall(r"(?<![0-9A-Za-z*])[0-9A-Za-z]+(?=[^0-9A-Za-z*])", ended)))


def rule_index(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rules by rarest token: ``token``, ``regex``, ``rule``, ``verdict``. ``urls`` has the column ``text``."""
    spark = urls.sparkSession
    rows = [(t, rule_regex(p), p, v) for v, p in rules for t in rule_tokens(p)]
    filed = spark.createDataFrame(rows, "token string, regex string, rule string, verdict string")
    held = (urls.select(F.explode(url_tokens(F.col("text"))).alias("token"))
            .join(filed.select("token").distinct(), "token", "left_semi")
            .groupBy("token").agg(F.count("*").alias("held")))
    rarest = Window.partitionBy("rule").orderBy(F.coalesce("held", F.lit(0)), "token")
    return (filed.join(held, "token", "left").withColumn("nth", F.row_number().over(rarest))
            .filter("nth = 1").drop("nth", "held"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` to every page.

    ``default`` is the verdict where no rule fits. Columns of ``pages`` with
    these names are replaced.
    """
    named = pages.drop("host", "path", "rule", "verdict")
    urls = (named.filter(F.col(url).isNotNull()).select(F.col(url).alias("judged")).distinct()
            .withColumn("text", F.concat(url_host(F.col("judged")), url_path(F.col("judged")))))
    candidates = (urls.withColumn("token", F.explode(url_tokens(F.col("text"))))
                  .join(rule_index(urls, rules), "token"))
    longest = F.max_by(F.struct("rule", "verdict"), F.struct(F.contains("rule", F.lit("/")), F.length("rule"), "rule"))
    verdicts = (candidates.filter(F.expr("text RLIKE regex"))
                .groupBy("judged").agg(longest.alias("found")))
    return (named.join(verdicts, named[url] == verdicts["judged"], "left")
            .withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)), "rule": F.col("found.rule"),
                          "verdict": F.coalesce("found.verdict", F.lit(default))})
            .drop("judged", "found"))
