"""URL filter: stated host and path rules, and association rules mined for all other URLs.

The pages that a stated rule decides are the labelled examples.  FP-growth
mines which combinations of URL tokens go with blocking or allowing; rules
of enough support and confidence judge the pages that no stated rule covers.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from belay.llm.common import read_rows, stored

BLOCK, ALLOW = "block", "allow"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"


SITE_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)
    return (F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")),
            F.coalesce(path, F.lit("")))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.lit(value(rule))).otherwise(out)
    return out


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens: scheme, labels of the host, words of the path, names of query parameters."""

    def named(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(kind + ":"), x))

    return F.coalesce(F.array_distinct(F.concat(
        named("scheme", F.array(F.lower(F.regexp_extract(url, r"^([^:/?#]*)://", 1)))),
        named("host", F.split(host, r"\.")),
        named("path", F.split(path, r"[^\p{L}\p{N}]+")),
        named("query", F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), 1)))), F.array().cast("array<string>"))


def merge_tokens(judged: DataFrame, min_support: float) -> DataFrame:
    """Put one name on all tokens that occur in exactly the same labelled URLs.

    Rules cannot tell such tokens apart, but their number doubles with each
    of them.  Only tokens of enough support are compared, and few are.
    """
    labelled = judged.where("stated is not null")
    least = min_support * labelled.count()
    places = labelled.select(F.explode("tokens").alias("token"), F.xxhash64("page_id", "host", "path", "tokens").cast("decimal(20,0)").alias("place"))
    same = places.groupBy("token").agg(F.count("*").alias("n"), F.sum("place").alias("places")).where(F.col("n") >= least) \
        .groupBy("n", "places").agg(F.array_sort(F.collect_list("token")).alias("tokens")).where(F.size("tokens") > 1).collect()
    names = {token: r["tokens"][0] for r in same for token in r["tokens"][1:]}
    if not names:
        return judged
    known = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    return judged.withColumn("tokens", F.array_distinct(F.transform("tokens", lambda t: F.coalesce(F.try_element_at(known, t), t))))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = SITE_RULES, min_support: float = 0.01,
               min_confidence: float = 0.8) -> DataFrame:
    """Allow or block every URL.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.
    Returns page_id, host, path, rule (the stated rule that decides, else
    null) and verdict: that rule's, else that of the mined rule of highest
    confidence (then support, then allow before block) among those whose
    tokens the URL has, else allow.  A null URL or one without ``://`` has
    an empty host and path.  ``min_support`` bounds how many tokens and
    mined rules there are, whatever the number of pages.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    judged = stored(parts.select(
        "page_id", "host", "path",
        fitting_rule(F.col("host"), F.col("path"), rules, lambda r: r.host + r.path).alias("rule"),
        fitting_rule(F.col("host"), F.col("path"), rules, lambda r: r.verdict).alias("stated"),
        url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens")), "urls")
    judged = merge_tokens(judged, min_support)

    labelled = judged.where("stated is not null").select(
        F.array_append("tokens", F.concat(F.lit("verdict:"), "stated")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(labelled)
    mined = stored(model.associationRules.where(F.col("consequent")[0].startswith("verdict:")).select(
        "antecedent", F.struct("confidence", "support", (F.col("consequent")[0] == "verdict:" + ALLOW).alias("allow"))
        .alias("strength")), "mined")

    # Only tokens of mined rules matter, so pages with the same ones are judged once.
    known = [r[0] for r in mined.select(F.explode("antecedent")).distinct().collect()]
    seen = F.array_sort(F.array_intersect("tokens", F.array(*map(F.lit, known)).cast("array<string>")))
    open_pages = judged.where("stated is null").withColumn("seen", seen)
    kinds = open_pages.select("seen").distinct()
    # Inverted index: a mined rule is posted under its first token and checked for the others.
    posted = mined.select(F.array_min("antecedent").alias("token"), "antecedent", "strength")
    matched = kinds.select("seen", F.explode("seen").alias("token")).join(posted, "token") \
        .where(F.size(F.array_except("antecedent", "seen")) == 0)
    best = matched.groupBy("seen").agg(F.max("strength")["allow"].alias("allow"))
    decided = open_pages.join(best, "seen", "left").select(
        "page_id", "host", "path", "rule",
        F.when(F.coalesce("allow", F.lit(True)), ALLOW).otherwise(BLOCK).alias("verdict"))
    return judged.where("stated is not null").select("page_id", "host", "path", "rule", F.col("stated").alias("verdict")) \
        .unionByName(decided)


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return judge_urls(read_rows(spark, base, "pages"))
