"""Allow and block lists of hosts and path prefixes, judged without a join.

Every rule that could fit a url is a key cut out of the url itself: a host
suffix and a path prefix.  A Bloom filter cascade, built over all such keys of
the corpus, then says exactly which of them are rules.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm.bloom import Cascade, build_cascade
from shipflow.llm.staging import stage
from shipflow.session import shared_dir
from shipflow.sources.tables import read_table

#: Largest filter that is sent to the executors; longer lists are judged in several passes.
MAX_FILTER_BYTES = 64 << 20
#: Rules of the page corpus: verdict, host, path prefix.
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def rules(spark: SparkSession, listed: list[tuple[str, str, str]]) -> DataFrame:
    """(verdict, host, path) rows of a short list."""
    rows = F.array(*[F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path"))
                     for v, h, p in listed])
    return spark.range(1).select(F.inline(rows))


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, all other characters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return lower_ascii(host), path


def judge_urls(pages: DataFrame, listed: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """``pages`` (page_id, url) with host, path, rule and verdict.

    A rule of ``listed`` (verdict, host, path) fits its host and all subdomains
    where the url's path starts with the rule's; the longest one wins, and of
    one rule with both verdicts ``block``.  Urls that no rule fits, null urls
    among them, are allowed with a null ``rule``.
    """
    shared_dir(pages.sparkSession)
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    listed = stage(
        listed.select(F.concat(lower_ascii(F.col("host")), "path").alias("key"), F.col("verdict") == "block",
                      F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("letters"))
        .toDF("key", "block", "labels", "letters").dropna()
        .groupBy("key", "labels", "letters").agg(F.max("block").alias("block")), "url-rules")
    # Number of host labels and path letters of the rules: at most the longest url has of them.
    shapes = [(r["labels"], r["letters"]) for r in listed.select("labels", "letters").distinct().collect()]
    if not shapes:
        return pages.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    n_pages = pages.count()
    bits = listed.count() * max(8.0, 1.44 * math.log2(max(2, n_pages * len(shapes))))
    passes = math.ceil(bits / 8 / max_filter_bytes)

    judged = pages.select("*", _keys(shapes).alias("keys"),
                          F.lit(None).cast("struct<letters: int, rule: string, block: boolean>").alias("best"))
    universe = judged.select(F.explode("keys").alias("key"))
    for i in range(passes):
        in_pass = F.pmod(F.xxhash64("key", F.lit("pass")), F.lit(passes)) == i
        for block in (True, False):
            own = listed.filter((F.col("block") == block) & in_pass).select("key")
            cascade = build_cascade(own, universe.filter(in_pass), n_pages * len(shapes), max_filter_bytes)
            judged = judged.withColumn("best", F.greatest("best", _longest(cascade, i, passes, block)))
        if passes > 1:  # the next pass needs the memory of this one's filters
            judged = stage(judged, "url-verdicts")
    return judged.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.when(F.col("best.block"), "block").otherwise("allow").alias("verdict"))


def _longest(cascade: Cascade, i: int, passes: int, block: bool) -> Column:
    """The longest of a row's ``keys`` that are rules of this cascade, with its verdict."""
    fits = F.filter("keys", lambda k: (F.pmod(F.xxhash64(k, F.lit("pass")), F.lit(passes)) == i) & cascade.contains(k))
    return F.array_max(F.transform(
        fits, lambda k: F.struct(F.length(k).alias("letters"), k.alias("rule"), F.lit(block).alias("block"))))


def _keys(shapes: list[tuple[int, int]]) -> Column:
    """Rules of the given shapes that would fit a row's ``host`` and ``path``."""
    labels = F.split("host", r"\.")
    keys = [F.when((F.size(labels) >= n) & (F.length("path") >= m),
                   F.concat(F.array_join(F.slice(labels, -n, n), "."), F.substring("path", 1, m)))
            for n, m in sorted(shapes)]
    return F.array_distinct(F.array_compact(F.array(*keys)))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every crawled page."""
    return judge_urls(read_table(spark, root, "pages"), rules(spark, PAGE_RULES))
