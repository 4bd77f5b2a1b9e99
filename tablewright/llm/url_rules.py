"""Allow and block rules for URLs, judged by one sorted sweep.

A rule has a host and a path. It fits its host and all subdomains if the URL's
path starts with the rule's; of several, the one with the longest text wins.

Canonical keys hold the host's labels in reverse, then the path. There a rule
is an interval: it begins at its own key and ends after all keys that start
with it. A URL has one key for each parent domain of its host. Keys and rules
are sorted together; a key's innermost open rule is the one that the last
begin or end before it leaves on top of the stack of open rules. What lies
below a rule on that stack is looked up once per rule, so the sweep only
carries the top on. Rows are swept in ranges of about equal size, each of which
starts with the top left by the ranges before it; a URL that fills a third of
the rows is spread over ranges by a hash of the row id.

All of it is DataFrame functions. Odd input: a URL that is NULL or has no
``://`` has an empty host and path and gets the default verdict, as do URLs
that no rule fits. Repeated rows are each judged. Rules with a NULL field are
ignored; of repeated rules the smallest verdict counts. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewright.llm.ranges import range_bounds, range_of, shuffle_partitions

DEFAULT_VERDICT = "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    return F.encode(F.concat(F.array_join(labels, "."), F.lit("\x01"), path), "UTF-8")


def _boundaries(rules: DataFrame) -> DataFrame:
    """(key, top): where a rule begins or ends, and which rule is innermost from there on."""
    rule = F.struct(F.concat("host", "path").alias("rule"), "verdict")
    labels = F.reverse(F.split(F.translate("host", _UPPER, _LOWER), r"\."))
    known = rules.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    known = known.select(_key(labels, F.col("path")).alias("key"), F.array_join(labels, ".").alias("labels"), "path", rule.alias("own"))
    shorter = F.transform(F.sequence(F.lit(0), F.length("path") - 1), lambda n: F.substring(F.col("path"), F.lit(1), n))
    above = known.where("path != ''").select("key", "labels", F.explode(shorter).alias("path"))
    parent = above.join(known.select("labels", "path", "own"), ["labels", "path"]).groupBy("key").agg(F.max_by("own", F.length("path")).alias("parent"))
    nothing = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    nested = known.join(parent, "key", "left")
    begins = nested.select("key", F.col("own").alias("top"))
    ends = nested.select(F.concat("key", F.lit(bytearray(b"\xff"))).alias("key"), F.coalesce("parent", nothing).alias("top"))
    return begins.union(ends)


def judge(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """Per row: id, ``host``, ``path``, the winning ``rule`` (NULL if none fits) and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.
    """
    urls = pages.groupBy(F.col(id_column).alias("id"), F.col(url_column).alias("url")).agg(F.count("*").alias("copies"))
    urls = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))}).drop("url")
    labels = F.reverse(F.split("host", r"\."))
    depths = F.sequence(F.lit(1), F.size(labels))
    spread = F.unhex(F.lpad(F.hex(F.xxhash64("id")), 16, "0"))
    keys = urls.withColumn("depth", F.explode(depths)).withColumn(
        "key", F.concat(_key(F.slice(labels, F.lit(1), F.col("depth")), F.col("path")), F.lit(bytearray(b"\x00")), spread)
    )
    bounds = range_bounds(keys, "key", shuffle_partitions(pages))
    keys = keys.withColumn("range", range_of(F.col("key"), bounds))
    edges = _boundaries(rules).withColumn("range", range_of(F.col("key"), bounds))

    # the top that each range starts with: the last one set in any range before it
    left = edges.groupBy("range").agg(F.max_by("top", "key").alias("top"))
    ranges = pages.sparkSession.range(len(bounds) + 1).select(F.col("id").cast("int").alias("range")).join(left, "range", "left")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("range", F.last("top", ignorenulls=True).over(before).alias("top")).where("top is not null")

    events = keys.drop("depth").unionByName(edges, allowMissingColumns=True).unionByName(starts, allowMissingColumns=True)
    sweep = Window.partitionBy("range").orderBy(F.asc_nulls_first("key")).rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumn("top", F.last("top", ignorenulls=True).over(sweep)).where("copies is not null")
    best = swept.groupBy("id", "host", "path", "copies").agg(F.max_by("top", F.struct(F.coalesce(F.length("top.rule"), F.lit(-1)), "top.rule")).alias("top"))
    return best.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        F.col("id").alias(id_column), "host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict")
    )
