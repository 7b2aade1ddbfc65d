"""Allow and block lists for URLs, matched by hashed host and path expressions.

A rule is a host and the start of a path. Each URL is expanded into every
suffix of its host combined with every folder of its path; these expressions
meet the rules on four bytes of their SHA-256, and only then is the full
digest of the rule compared. The lists can therefore hold millions of rules
and are never scanned for each URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamekeep.llm.columns import ascii_lower, pack, with_columns
from gamekeep.llm.shared_keys import attach, row_hash

SHORT_HEX = 8


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, verdict) as a DataFrame."""
    rows = F.array(
        *[
            F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict"))
            for h, p, v in rules
        ]
    )
    return spark.range(1).select(F.inline(rows))


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise(F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def _folder(path: Column) -> Column:
    """The path up to and with its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict of each URL.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains when the URL's path starts with the rule's. The longest rule
    wins, then the verdict that sorts last (block before allow). URLs without
    a rule get a null rule and the ``default`` verdict. A null URL, or one
    without ``://``, has an empty host and path. Rules with null fields fit
    nothing. Repeated URLs are judged once, and the pages of one URL are dealt
    over several tasks when they get its verdict.
    """
    rules = rules.select("host", "path", "verdict").dropna()
    rules = rules.select(
        _digest(F.col("host"), F.col("path")).alias("digest"),
        F.substring(_digest(F.col("host"), _folder(F.col("path"))), 1, SHORT_HEX).alias("short"),
        F.char_length("path").alias("path_chars"),
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.size(F.split("path", "/")).alias("parts"),
    )
    deepest = rules.agg(F.max("labels"), F.max("parts")).first()
    max_labels, max_parts = deepest[0] or 1, deepest[1] or 1

    rows = pages.select(
        pack(pages).alias("page"),
        row_hash(pages).alias("hash"),
        url_host(F.col(url)).alias("host"),
        url_path(F.col(url)).alias("path"),
    ).withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))})

    labels, parts = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels))),
        lambda k: F.call_function("substring_index", F.col("host"), F.lit("."), -k),
    )
    folders = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max_parts))),
        lambda k: F.when(k == 1, F.lit("")).otherwise(
            F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), k - 1), F.lit("/"))
        ),
    )
    best = (
        rows.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"))
        .select("host", "path", "suffix", F.explode(folders).alias("folder"))
        .withColumn("short", F.substring(_digest(F.col("suffix"), F.col("folder")), 1, SHORT_HEX))
        .join(rules, "short")
        .where(_digest(F.col("suffix"), F.expr("left(path, path_chars)")) == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.char_length("rule").alias("chars"), "verdict", "rule")).alias("best"))
    )
    judged = attach(rows, best, ["host", "path"], F.col("hash"))
    return with_columns(
        judged,
        "page",
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("best.rule"),
        verdict=F.coalesce("best.verdict", F.lit(default)),
    )
