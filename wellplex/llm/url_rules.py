"""Allows or blocks URLs by host and path rules, with DataFrame functions alone.

A host read from its last label, `com.example.www.`, begins with the key of every domain above it.
A rule host is thus an interval of sorted keys, and intervals are nested or apart. One sort lays
URLs and interval ends in line; the last end before a URL tells which rules are active there, like
a stack from which ended rules are gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_STACK = "array<struct<size: int, path: string, rule: string, verdict: string>>"


def url_host(url: Column) -> Column:
    """What follows the first :// up to / ? # or the end, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ? # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _ends(rules: DataFrame) -> DataFrame:
    """For both ends of each rule host's interval: key, and the rules that are active from there on."""
    text = F.concat("host", "path")
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.translate("host", _UPPER, _LOWER).alias("host"),
        F.struct(F.length(text).alias("size"), "path", text.alias("rule"), "verdict").alias("rule"),
    )
    labels = F.split("host", r"\.")
    above = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )
    hosts = rules.select("host").distinct()
    pairs = hosts.select(F.col("host").alias("below"), F.explode(above).alias("host")).join(rules, "host")
    own = F.col("host") == F.col("below")
    stacks = pairs.groupBy("below").agg(
        F.collect_list("rule").alias("active"), F.collect_list(F.when(~own, F.col("rule"))).alias("left")
    )
    start = _key(F.col("below"))
    end = F.concat(F.substring(start, F.lit(1), F.length(start) - 1), F.lit("/"))  # "/" is next to "."
    return stacks.select(
        F.explode(F.array(F.struct(start.alias("key"), F.col("active").alias("stack")), F.struct(end.alias("key"), F.col("left").alias("stack")))).alias("end")
    ).select("end.*")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Adds host, path, rule and verdict to each row; columns of these names are replaced.

    `rules` has host, path and verdict. A rule fits its host and all hosts below it, where the URL's
    path begins with the rule's. The longest rule that fits wins (host and path together; of equally
    long ones the verdict that comes last in the alphabet, so block before allow). Without one, rule
    is null and the verdict is `default`. Null URLs, and those without ://, have an empty host and
    path. Rules with a null are left out; repeated rules change nothing.

    Each partition of the sort sweeps all rules once, so a host that fills the table needs no
    partition of its own.
    """
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rest = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    urls = pages.select(
        F.struct(*rest).alias("row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")
    ).select(
        F.pmod(F.xxhash64("host", "path", F.monotonically_increasing_id()), F.lit(parts)).alias("part"),
        _key(F.col("host")).alias("key"), F.lit(None).cast(_STACK).alias("stack"), F.lit(1).alias("kind"), "row", "host", "path",
    )
    ends = _ends(rules).select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))).alias("part"), "key", F.col("stack").cast(_STACK), F.lit(0).alias("kind")
    )
    sweep = Window.partitionBy("part").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = urls.unionByName(ends, allowMissingColumns=True).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
    best = F.array_max(F.transform(F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"])), lambda r: F.struct(r["size"], r["verdict"], r["rule"])))
    return swept.filter("kind = 1").select(
        "row", "host", "path", best.alias("best")
    ).select("row.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
