"""Judge URLs by host and path rules through an index of rule tokens.

A rule names a host and the start of a path, like ``example.net/en/``. It
fits the host itself and all of its subdomains. Testing every rule on every
URL would cost their product, so each rule is filed under one literal token
that every URL it fits must contain: of its host labels and whole path
segments, the one that the fewest URLs have. The tokens of a URL fetch the
few rules filed under them, and only those run their regular expression.

URLs are judged once per distinct host and path. All of it is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(host: Column, path: Column) -> Column:
    """Host labels, and the path segments that end with a slash, marked apart by their slash."""
    parts = F.split(path, "/")
    whole = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    return F.array_distinct(F.concat(F.split(host, r"\."), F.transform(whole, lambda part: F.concat(part, F.lit("/")))))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row of ``pages``.

    ``rules`` has string columns ``action``, ``host`` (lower case) and
    ``path`` (starting with ``/``). Of the rules that fit, the longest wins
    and its action is the verdict; ties go to the rule later in code point
    order. Without a fitting rule, ``rule`` is null and the verdict is
    ``default``; so it is for a null URL or one without ``://``, whose host
    and path are empty. Rows are neither dropped nor merged; columns of
    ``pages`` with the names of results are replaced.
    """
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    sites = judged.select("host", "path").where("host != ''").distinct()
    site_tokens = sites.select("host", "path", F.explode(tokens(F.col("host"), F.col("path"))).alias("token"))

    quoted = F.concat(F.lit(r"^(?:[^/]*\.)?\Q"), F.replace(F.concat("host", "path"), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    named = rules.select(F.concat("host", "path").alias("rule"), "action", quoted.alias("pattern"), tokens(F.col("host"), F.col("path")).alias("tokens")).distinct()
    rule_tokens = named.select("rule", "action", "pattern", F.explode("tokens").alias("token")).where("token != '/'")
    seen = site_tokens.join(rule_tokens.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count("*").alias("urls"))
    index = (
        rule_tokens.join(seen, "token", "left")
        .groupBy("rule", "action", "pattern")
        .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token"))
    )
    fitting = (
        site_tokens.join(index, "token")
        .where(F.expr("rlike(concat(host, path), pattern)"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "action")).alias("best"))
        .select("host", "path", "best.rule", F.col("best.action").alias("verdict"))
    )
    return judged.join(fitting, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
