"""Skew-safe windows equal plain windows; salted joins equal plain joins."""

from __future__ import annotations

import datetime as dt
import statistics

from pyspark.sql import Window
import pytest
from pyspark.sql import functions as F

from tablewright.sources.sinks import csv_report_lines
from tablewright.operators import skew, windows
from tests.compare import canon


def events(spark):
    # Made-up rows: one very hot key spread over many days, sparse keys, NULL values and ties.
    rows = []
    for i in range(600):
        rows.append((1, dt.datetime(2026, 1, 1) + dt.timedelta(hours=7 * i), i, None if i % 7 == 0 else i % 13))
    for k in range(2, 40):
        for j in range(k % 5):
            rows.append((k, dt.datetime(2026, 1, 1) + dt.timedelta(days=j), j, None if j == 1 else k + j))
    rows.append((3, dt.datetime(2026, 1, 1), 99, 5))
    return spark.createDataFrame(rows, "k bigint, ts timestamp, seq int, v int")


def as_set(df, cols):
    return sorted(tuple(canon(r[c]) for c in cols) for r in df.collect())


def test_bucketed_running_sum_equals_plain_window(spark):
    df = events(spark)
    order = [F.col("ts"), F.col("seq")]
    got = windows.running_sum(df, ["k"], order, "v", "run", bucket=windows.day_bucket(F.col("ts")))
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum("v").over(w))
    assert as_set(got, ["k", "seq", "ts", "run"]) == as_set(want, ["k", "seq", "ts", "run"])


def test_bucketed_forward_fill_and_remaining_mean(spark):
    df = events(spark)
    order = [F.col("ts"), F.col("seq")]
    filled = windows.forward_fill(df, ["k"], order, "v", "f", bucket=windows.day_bucket(F.col("ts")))
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("f", F.last("v", ignorenulls=True).over(w))
    assert as_set(filled, ["k", "seq", "ts", "f"]) == as_set(want, ["k", "seq", "ts", "f"])
    rev = [F.col("ts").desc(), F.col("seq").desc()]
    rem = windows.remaining_mean(df, ["k"], rev, "v", "m", reverse_bucket=-windows.day_bucket(F.col("ts")))
    wf = Window.partitionBy("k").orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    want_m = df.withColumn("m", F.avg(F.col("v").cast("double")).over(wf))
    assert as_set(rem, ["k", "seq", "ts", "m"]) == as_set(want_m, ["k", "seq", "ts", "m"])


def test_ordered_index_is_consecutive(spark):
    df = spark.range(0, 5000).withColumn("x", (F.col("id") * 7919) % 5000)
    out = windows.ordered_index(df.repartition(16), [F.col("x")], "n")
    rows = sorted((r["n"], r["x"]) for r in out.collect())
    assert [n for n, _ in rows] == list(range(1, 5001))
    assert [x for _, x in rows] == sorted(x for _, x in rows)


def test_exact_median_and_hot_keys(spark):
    counts = [1, 1, 2, 3, 5, 8, 40, 4000]
    rows = [(k, i) for k, c in enumerate(counts) for i in range(c)]
    df = spark.createDataFrame(rows, "k bigint, i int")
    hot = skew.hot_keys(df, "k", min_count=100, skew_ratio=50.0)
    got = [(r["k"], r["rows"], r["median_count"]) for r in hot.collect()]
    assert got == [(7, 4000, statistics.median(counts))]
    assert skew.hot_keys(df.limit(0), "k").count() == 0


def test_salted_join_equals_plain_join_and_spreads_hot_keys(spark):
    # Made-up facts with one key holding most rows, and a dimension with NULL and unmatched keys.
    facts = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 != 0, F.lit(1)).otherwise(F.col("id") % 50).cast("bigint").alias("k"),
        F.col("id").alias("row_id"),
    ).union(spark.createDataFrame([(None, -1)], "k bigint, row_id bigint"))
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(0, 40)] + [(None, "nobody")], "k bigint, name string")
    plan = skew.materialize_plan(skew.salt_plan(skew.hot_keys(facts, "k", min_count=100), 1000, 64), "k")
    assert plan.first()["salts"] > 1
    salted = skew.salted_join(facts, dim, "k", plan, ["row_id"])
    plain = facts.join(dim, "k")
    assert as_set(salted, ["k", "row_id", "name"]) == as_set(plain, ["k", "row_id", "name"])
    spread = skew.salt_rows(facts, "k", plan, ["row_id"]).filter("k = 1").groupBy("salt").count().collect()
    sizes = [r["count"] for r in spread]
    assert len(sizes) == plan.first()["salts"]
    assert max(sizes) <= 1.3 * (sum(sizes) / len(sizes))


def test_skew_safe_ranks_equal_plain_ranks(spark):
    # Made-up orders: customer 1 is hot with many tied and NULL totals.
    rows = [(1, i, None if i % 17 == 0 else (i * 37) % 200) for i in range(3000)]
    rows += [(k, 10_000 + k * 10 + j, (k * j) % 7) for k in range(2, 30) for j in range(k % 6)]
    df = spark.createDataFrame(rows, "k bigint, id bigint, v int")
    got = windows.ranks_skew_safe(df, "k", "v", "id")
    want = windows.ranks(df, ["k"], [F.col("v").desc_nulls_last()], [F.col("id")])
    cols = ["k", "id", "row_num", "rnk", "dense_rnk"]
    assert as_set(got, cols) == as_set(want, cols)


def test_even_ranges_split_a_busy_day(spark):
    # Made-up times: nine in ten rows fall on one day.
    df = spark.range(20_000).select(F.when(F.col("id") % 10 > 0, F.col("id")).otherwise(F.col("id") * 1_000_000).alias("t"))
    df = df.union(spark.createDataFrame([(None,)], "t bigint"))
    cut = windows.with_even_ranges(df, F.col("t"), "r")
    found = cut.groupBy("r").agg(F.count("*").alias("n"), F.min("t").alias("low"), F.max("t").alias("high")).orderBy("r").collect()
    assert len(found) == 8 and max(r["n"] for r in found) < 1.2 * 20_000 / 8
    assert all(a["high"] < b["low"] for a, b in zip(found, found[1:]))
    assert cut.filter("t is null").first()["r"] == 0
    assert windows.with_even_ranges(df.limit(0), F.col("t"), "r").count() == 0


def test_join_spreads_common_and_missing_keys(spark):
    # Made-up lines: half without a key, a third with the same one.
    lines = spark.range(12_000).select("id", F.when(F.col("id") % 2 == 0, None).when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("k"))
    names = spark.createDataFrame([(7, "seven"), (9, "nine"), (None, "nobody")], "k bigint, name string")
    plan = skew.heavy_key_plan(lines, "k")
    assert [tuple(r) for r in plan.collect()] == [(7, 6)]
    want = as_set(lines.join(names, "k", "left"), ["id", "k", "name"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = skew.salted_join(lines, names, "k", plan, ["id"], "left")
        assert as_set(got, ["id", "k", "name"]) == want
        sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 12_000 / 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_prefix_is_restored_once_and_only_where_missing(spark):
    from tablewright.operators.joins import restore_key_prefix

    master = spark.createDataFrame([("T1",), ("T1",), ("1",), ("T2",), ("TT3",), ("4",), (None,)], "sku string")
    lines = spark.createDataFrame(list(enumerate(["1", "2", "T2", "T3", "4", "5", None, ""])), "id int, sku string")
    got = restore_key_prefix(lines, master, "sku", "sku", skew.heavy_key_plan(lines, "sku"), ["id"])
    assert sorted((r["id"], r["sku"], r["known"]) for r in got.collect()) == [
        (0, "T1", True), (1, "T2", True), (2, "T2", True), (3, "T3", False),
        (4, "4", True), (5, "5", False), (6, None, False), (7, "", False),
    ]


def test_budgets_match_the_items_they_cover(spark):
    from tablewright.operators.joins import budget_matches

    items = spark.createDataFrame([("a", 100), ("b", 100), ("c", 25_000), ("d", 50_000), ("e", None)], "item string, cents bigint")
    buyers = spark.createDataFrame([(1, 99), (2, 100), (3, 24_999), (4, 25_000), (5, 50_000), (6, 10**9), (7, None)], "id int, budget bigint")
    got = budget_matches(buyers, items, F.col("budget"), F.col("cents"), "item")
    assert sorted((r["id"], r["affordable"], r["top_item"]) for r in got.collect()) == [
        (2, 2, "a"), (3, 2, "a"), (4, 3, "c"), (5, 4, "d"), (6, 4, "d"),
    ]
    assert budget_matches(buyers, items.limit(0), F.col("budget"), F.col("cents"), "item").count() == 0


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_report_keeps_every_line(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = spark.range(120_000).select("id", F.repeat(F.md5(F.col("id").cast("string")), 8).alias("wide"))
        lines = csv_report_lines(rows.repartition(16), [F.col("id")])
        found = lines.agg(F.count("*"), F.count_distinct("line_no"), F.min("line_no"), F.max("line_no")).first()
        assert tuple(found) == (120_001, 120_001, 1, 120_001)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_frequent_keys_are_found_and_counted_exactly(spark):
    rows = spark.range(60_000).select(F.when(F.col("id") % 10 == 0, 7).when(F.col("id") % 10 == 1, F.col("id") % 4 + 100).when(F.col("id") % 10 > 2, F.col("id") * 31).alias("k"))
    found = {r.k: (r.rows, r.all_rows) for r in skew.frequent_keys(rows.repartition(6), "k", 0.02).collect()}
    counts = {r.k: r["count"] for r in rows.filter("k is not null").groupBy("k").count().filter("count > 54000 * 0.02").collect()}
    assert found == {k: (n, 54_000) for k, n in counts.items()} and len(found) == 3
    assert skew.frequent_keys(rows.limit(0), "k", 0.02).count() == 0
    assert skew.frequent_keys(spark.range(50_000), "id", 0.02).count() == 0
