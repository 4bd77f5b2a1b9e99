"""Skew handling: hot-key detection, salt plans, salting and salted joins.

A join or aggregation on a key that holds a large share of the rows sends
that share to one task. Salting splits each hot key into ``n`` sub-keys on
the large side and copies the matching rows of the other side ``n`` times,
so the join result is unchanged while the hot key's work is spread over
``n`` tasks. The salt of a row is a hash of stable row-identity columns,
never of partition layout, so reruns and identical rows get the same salt.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-NULL key; partial aggregation before the shuffle."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def exact_median(counts: DataFrame, value: str = "rows") -> Column:
    """The exact median of a column as a scalar subquery (mean of the two middle values).

    Computed from a histogram of the values (how many keys have each count),
    which is small however many keys there are, so no task ever holds all
    values the way a percentile aggregate would.
    """
    hist = counts.groupBy(value).agg(F.count(F.lit(1)).alias("__k"))
    w = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(value, F.sum("__k").over(w).alias("__cum"))
    total = counts.agg(F.count(F.lit(1))).scalar()
    lo_pos = F.floor((total + 1) / 2)
    hi_pos = F.ceil((total + 1) / 2)
    lo = cum.filter(F.col("__cum") >= lo_pos).agg(F.min(value)).scalar()
    hi = cum.filter(F.col("__cum") >= hi_pos).agg(F.min(value)).scalar()
    return ((lo + hi) / 2).cast("double")


def hot_keys(
    df: DataFrame,
    key: str,
    min_count: int = 1000,
    skew_ratio: float = 50.0,
    top_n: int = 100,
    sample_fraction: float | None = None,
    sample_id: Sequence[str] | None = None,
) -> DataFrame:
    """Keys whose row count is at least max(min_count, skew_ratio x median count).

    At most ``top_n`` keys, largest first with ties by smaller key. With
    ``sample_fraction`` the counts come from a repeatable sample (a hash of
    ``sample_id`` columns) and are scaled back up. Columns: key, rows (or
    the scaled estimate), median_count.
    """
    src = df
    if sample_fraction is not None:
        ident = [F.col(c) for c in (sample_id or df.columns)]
        cut = int(round(sample_fraction * 1_000_000))
        src = df.filter(F.pmod(F.xxhash64(*ident), F.lit(1_000_000)) < cut)
    counts = key_counts(src, key)
    if sample_fraction is not None:
        counts = counts.withColumn("rows", F.round(F.col("rows") / F.lit(sample_fraction)).cast("bigint"))
    median = exact_median(counts)
    threshold = F.greatest(F.lit(float(min_count)), F.lit(skew_ratio) * median)
    hot = counts.filter(F.col("rows") >= threshold)
    top = hot.orderBy(F.col("rows").desc(), F.col(key)).limit(top_n)
    return top.select(key, "rows", median.alias("median_count"))


def salt_plan(
    hot: DataFrame, rows_per_salt: int = 200_000, max_salts: int = 256, rows_col: str = "rows"
) -> DataFrame:
    """Salts per hot key: ceil(rows / rows_per_salt), clamped to [1, max_salts]."""
    n = F.least(F.greatest(F.ceil(F.col(rows_col) / F.lit(rows_per_salt)), F.lit(1)), F.lit(max_salts))
    return hot.withColumn("salts", n.cast("int"))


def frequent_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys that hold more than ``share`` of the rows, with their exact counts.

    A sketch of frequent items finds candidates in one pass: each task fills
    its own and they are merged, so keys are not shuffled. It tracks so many
    keys that its error stays below a quarter of the share, and no frequent
    key is missed. Only the candidates, fewer than 2 / share, are then counted.
    """
    keys = df.select(F.col(key).alias("key")).filter("key is not null")
    most = math.ceil(2 / share)
    found = keys.agg(F.expr(f"approx_top_k(key, {most}, {max(10_000, 16 * most)})").alias("top"), F.count(F.lit(1)).alias("rows")).first()
    candidates = [item["item"] for item in found["top"] or [] if item["count"] > share * found["rows"] / 2]
    counted = keys.filter(F.col("key").isin(candidates)) if candidates else keys.limit(0)
    counts = counted.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > share * found["rows"]).select(F.col("key").alias(key), "rows", F.lit(found["rows"]).alias("all_rows"))


def heavy_key_plan(df: DataFrame, key: str) -> DataFrame:
    """Salts for each key that holds more rows than an even shuffle partition would.

    With p partitions fewer than p keys can do so, and their salts add up to
    less than 2p, whatever the size of the table: the plan is always small.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = F.ceil(F.col("rows") * parts / F.col("all_rows")).cast("int")
    return materialize_plan(frequent_keys(df, key, 1 / parts).withColumn("salts", salts), key)


def materialize_plan(plan: DataFrame, key: str) -> DataFrame:
    """Evaluate a salt plan once and return it as a small local table.

    The plan holds a bounded number of keys (see ``hot_keys`` and
    ``heavy_key_plan``), so both join sides can broadcast the same, already
    computed, plan.
    """
    rows = plan.select(key, "salts").collect()
    schema = plan.select(key, "salts").schema
    return plan.sparkSession.createDataFrame(rows, schema)


def salt_rows(
    df: DataFrame,
    key: str,
    plan: DataFrame,
    id_cols: Sequence[str],
    salt_col: str = "salt",
    broadcast_plan: bool = True,
) -> DataFrame:
    """Add a salt in [0, n) for rows of hot keys (n from the plan), 0 for all others.

    The salt is a hash of ``id_cols`` modulo n: deterministic per row and,
    over many rows, close to uniform across the n values. The plan is
    broadcast unless ``broadcast_plan`` is false (for plans whose size is
    not bounded by a top-n).
    """
    p = plan.select(F.col(key).alias("__hk"), F.col("salts").alias("__n"))
    p = F.broadcast(p) if broadcast_plan else p
    j = df.join(p, df[key] == p["__hk"], "left")
    h = F.xxhash64(*[F.col(c) for c in id_cols])
    salt = F.when(F.col("__n").isNotNull(), F.pmod(h, F.col("__n"))).otherwise(F.lit(0))
    return j.withColumn(salt_col, salt.cast("int")).drop("__hk", "__n")


def replicate_rows(
    df: DataFrame, key: str, plan: DataFrame, salt_col: str = "salt"
) -> DataFrame:
    """One copy of each hot key's rows per salt 0..n-1; other rows once with salt 0."""
    p = F.broadcast(plan.select(F.col(key).alias("__hk"), F.col("salts").alias("__n")))
    j = df.join(p, df[key] == p["__hk"], "left")
    salts = F.when(F.col("__n").isNotNull(), F.sequence(F.lit(0), F.col("__n") - 1)).otherwise(
        F.array(F.lit(0))
    )
    exploded = j.withColumn(salt_col, F.explode(salts))
    return exploded.withColumn(salt_col, F.col(salt_col).cast("int")).drop("__hk", "__n")


def salted_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    plan: DataFrame,
    id_cols: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``key`` with hot keys spread over salts; same rows as the plain join.

    ``plan`` should be materialised once (``materialize_plan``) so both
    sides see the same salts. Supports inner and left joins (the large side
    is the left side). Rows without a key match nothing and are spread too.
    ``condition`` narrows the matches further.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted joins support inner and left joins")
    parts = int(large.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anywhere = F.pmod(F.xxhash64(*id_cols), F.lit(parts)).cast("int")
    left = salt_rows(large, key, plan, id_cols, "__salt").withColumn(
        "__salt", F.when(F.col(key).isNull(), anywhere).otherwise(F.col("__salt"))
    )
    right = replicate_rows(small, key, plan, "__salt").withColumnRenamed(key, "__rk")
    cond = (left[key] == right["__rk"]) & (left["__salt"] == right["__salt"])
    out = left.join(right, cond if condition is None else cond & condition, how)
    return out.drop(right["__salt"]).drop(left["__salt"]).drop("__rk")


def partition_sizes(df: DataFrame, partitions: int, keys: Sequence[Column | str]) -> DataFrame:
    """Rows per shuffle partition after hash-redistributing on ``keys``."""
    return (
        df.repartition(partitions, *keys)
        .groupBy(F.spark_partition_id().alias("partition_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
