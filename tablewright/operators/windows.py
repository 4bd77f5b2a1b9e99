"""Window analytics: ranks, running and remaining aggregates, fills, gaps.

Ordered windows put a whole partition key in one task. For keys that can
be very large (a guest account holding a tenth of all rows) the running
operators here split each key into ordered buckets: a window runs inside
each (key, bucket), a small per-bucket aggregate gives every bucket the
total of the buckets before it, and one join adds that offset back. The
bucket must not decrease along the window order (an even range or a day of
the first order column, for example), so the result equals the plain window's.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, TimestampType

from tablewright.session import fresh_path

BUCKET = "__bucket"


def _null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key by a (is NULL, value or typed default) pair of plain columns.

    Windows, aggregates and joins then all partition on the same plain
    columns, so the join back to the window's output reuses its shuffle, and
    NULL keys still form their own group.
    """
    names: list[str] = []
    cols = {}
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        if isinstance(dtype, StringType):
            default = F.lit("")
        elif isinstance(dtype, (DateType, TimestampType)):
            default = F.lit("1970-01-01").cast(dtype)
        elif isinstance(dtype, BooleanType):
            default = F.lit(False)
        elif isinstance(dtype, NumericType):
            default = F.lit(0).cast(dtype)
        else:
            cols[f"__kn{i}"] = F.col(k).isNull()
            cols[f"__kv{i}"] = F.coalesce(F.col(k).cast("string"), F.lit(""))
            names += [f"__kn{i}", f"__kv{i}"]
            continue
        cols[f"__kn{i}"] = F.col(k).isNull()
        cols[f"__kv{i}"] = F.coalesce(F.col(k), default)
        names += [f"__kn{i}", f"__kv{i}"]
    return df.withColumns(cols), names


def _bucketed(df: DataFrame, bucket: Column | None) -> DataFrame:
    return df.withColumn(BUCKET, bucket if bucket is not None else F.lit(0))


def running_sum(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    value: str,
    out: str,
    bucket: Column | None = None,
    count_out: str | None = None,
) -> DataFrame:
    """Inclusive running sum of ``value`` per ``partition_by`` along ``order_by``.

    NULL values are skipped; the result is NULL while every value so far is
    NULL. ``count_out`` also keeps the running count of non-NULL values.
    ``bucket`` splits a key into ordered chunks (see module docstring).
    """
    if bucket is None:
        w = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        n, total = F.count(value).over(w), F.sum(value).over(w)
        cols = {out: F.when(n > 0, total)}
        if count_out:
            cols[count_out] = n
        return df.withColumns(cols)
    base, keys = _null_safe_keys(_bucketed(df, bucket), partition_by)
    w_local = (
        Window.partitionBy(*keys, BUCKET)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    d = base.withColumn("__ls", F.sum(value).over(w_local)).withColumn(
        "__lc", F.count(value).over(w_local)
    )
    totals = base.groupBy(*keys, BUCKET).agg(F.sum(value).alias("__bs"), F.count(value).alias("__bc"))
    w_prev = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        BUCKET,
        F.sum("__bs").over(w_prev).alias("__os"),
        F.sum("__bc").over(w_prev).alias("__oc"),
    )
    joined = d.join(offsets, [*keys, BUCKET], "left")
    n = F.col("__lc") + F.coalesce(F.col("__oc"), F.lit(0))
    total = F.coalesce(F.col("__ls"), F.lit(0)) + F.coalesce(F.col("__os"), F.lit(0))
    cols = {out: F.when(n > 0, total)}
    if count_out:
        cols[count_out] = n
    return joined.withColumns(cols).select(*df.columns, *cols.keys())


def remaining_mean(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    value: str,
    out: str,
    reverse_bucket: Column | None = None,
) -> DataFrame:
    """Mean of ``value`` from this row to the partition's last row, as a double.

    Computed as a running sum and count in reverse order, so it stays linear
    instead of re-reading an unbounded-following frame. ``reverse_bucket``
    must not decrease along the reversed order.
    """
    d = running_sum(df, partition_by, order_by, value, "__rem_sum", reverse_bucket, "__rem_cnt")
    return d.withColumn(
        out,
        F.when(
            F.col("__rem_cnt") > 0,
            F.col("__rem_sum").cast("double") / F.col("__rem_cnt"),
        ),
    ).drop("__rem_sum", "__rem_cnt")


def forward_fill(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    value: str,
    out: str,
    bucket: Column | None = None,
) -> DataFrame:
    """The row's own value, else the last non-NULL value before it in its partition."""
    if bucket is None:
        w = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return df.withColumn(out, F.last(value, ignorenulls=True).over(w))
    base, keys = _null_safe_keys(_bucketed(df, bucket), partition_by)
    w_local = (
        Window.partitionBy(*keys, BUCKET)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    d = base.withColumn("__ll", F.last(value, ignorenulls=True).over(w_local))
    order_struct = F.struct(*order_by) if len(order_by) > 1 else order_by[0]
    lasts = base.groupBy(*keys, BUCKET).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), order_struct)).alias("__bl")
    )
    w_prev = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = lasts.select(*keys, BUCKET, F.last("__bl", ignorenulls=True).over(w_prev).alias("__ol"))
    joined = d.join(offsets, [*keys, BUCKET], "left")
    return joined.withColumn(out, F.coalesce("__ll", "__ol")).select(*df.columns, out)


def ranks(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    tie_breaker: Sequence[Column],
) -> DataFrame:
    """row_num (ties broken by ``tie_breaker``), rnk (with gaps) and dense_rnk."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    w_rn = Window.partitionBy(*partition_by).orderBy(*order_by, *tie_breaker)
    return df.select(
        "*",
        F.row_number().over(w_rn).alias("row_num"),
        F.rank().over(w).alias("rnk"),
        F.dense_rank().over(w).alias("dense_rnk"),
    )


def nth_highest_rows(
    df: DataFrame, partition_by: Sequence[str], value: str, n: int
) -> DataFrame:
    """Rows holding their partition's n-th highest distinct ``value``.

    Distinct values are ranked with ``dense_rank() <= n``, which Spark
    limits per group before the shuffle; the n-th values are then joined
    back to the rows (at most one value per partition key).
    """
    keys = list(partition_by)
    distinct_vals = df.select(*keys, value).filter(F.col(value).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    nth = (
        distinct_vals.withColumn("__dr", F.dense_rank().over(w))
        .filter(F.col("__dr") <= n)
        .filter(F.col("__dr") == n)
        .drop("__dr")
    )
    return df.join(nth, keys + [value], "left_semi")


def moving_average_rows(
    daily: DataFrame, partition_by: Sequence[str], order_col: str, value: str, rows: int, out: str
) -> DataFrame:
    """Mean over this row and up to ``rows - 1`` preceding rows."""
    w = Window.partitionBy(*partition_by).orderBy(order_col).rowsBetween(-(rows - 1), 0)
    return daily.withColumn(out, F.avg(F.col(value).cast("double")).over(w))


def moving_average_days(
    daily: DataFrame, partition_by: Sequence[str], day_col: str, value: str, days: int, out: str
) -> DataFrame:
    """Mean over rows whose day lies in [day - (days - 1), day]."""
    w = (
        Window.partitionBy(*partition_by)
        .orderBy(F.unix_date(F.col(day_col)))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.withColumn(out, F.avg(F.col(value).cast("double")).over(w))


def date_gaps(df: DataFrame, partition_by: Sequence[str], day_col: str) -> DataFrame:
    """Per key, each missing range between consecutive distinct days more than a day apart."""
    keys = list(partition_by)
    days = df.select(*keys, day_col).filter(F.col(day_col).isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy(day_col)
    return (
        days.withColumn("__prev", F.lag(day_col).over(w))
        .filter(F.datediff(F.col(day_col), F.col("__prev")) > 1)
        .select(
            *keys,
            F.date_add("__prev", 1).alias("gap_start"),
            F.date_sub(F.col(day_col), 1).alias("gap_end"),
            (F.datediff(F.col(day_col), F.col("__prev")) - 1).cast("int").alias("gap_days"),
        )
    )


def day_bucket(ts: Column) -> Column:
    """Whole UTC days since the epoch: a bucket that never decreases with time.

    A NULL time gets the smallest bucket, as NULLs sort first ascending.
    """
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("bigint")
    return F.coalesce(days, F.lit(-(2**62)))


def ordered_index(df: DataFrame, order_by: Sequence[Column], out: str, start: int = 1) -> DataFrame:
    """Consecutive numbers in a global order, without a single-task window.

    A global sort cuts the rows into ranges. The sorted rows are written with
    their range once, so that numbering within ranges and the (tiny) range
    counts that give the offsets agree on where each row is.
    """
    names = [f"__ix{i}" for i in range(len(order_by))]
    ranged = df.select("*", *[c.alias(n) for c, n in zip(order_by, names)]).orderBy(*names)
    path = fresh_path(df.sparkSession, "ordered")
    ranged.withColumn("__part", F.spark_partition_id()).write.parquet(path)
    tagged = df.sparkSession.read.parquet(path)
    local = tagged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__part").orderBy(*names))
    )
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__off"),
    )
    return (
        local.join(F.broadcast(offsets), "__part")
        .withColumn(out, (F.col("__local") + F.col("__off") + (start - 1)).cast("int"))
        .drop("__part", "__local", "__off", *names)
    )


def with_even_ranges(df: DataFrame, number: Column, out: str, like: DataFrame | None = None, ranges: int | None = None) -> DataFrame:
    """Add ``out``, the range that ``number`` falls in: never decreasing with it, NULLs in range 0.

    Approximate quantiles cut the numbers into ``ranges``, one per shuffle
    partition unless given, so no range holds much more than its share of the rows, however
    large a key is or however busy a day. Only rows with equal numbers can't
    be parted. The quantiles come from ``like`` if given, a table with similar
    numbers that is cheaper to read; they decide how even the ranges are, not
    the results.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    as_double = F.coalesce(number.cast("double"), F.lit(float("-inf")))
    seen = (df if like is None else like).select(as_double.alias("__number"))
    cuts = seen.approxQuantile("__number", [i / ranges for i in range(1, ranges)], min(0.001, 0.25 / ranges))
    bounds = sorted({c for c in cuts if math.isfinite(c)})
    if not bounds:
        return df.withColumn(out, F.lit(0))
    cutter = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="__number", outputCol=out)
    return cutter.transform(df.withColumn("__number", as_double)).drop("__number").withColumn(out, F.col(out).cast("int"))


def beside(df: DataFrame, keys: list[str], rng: str, value: Column, out: str, after: bool) -> DataFrame:
    """Add ``value`` of the key's next (or previous) row by ``__t``, also across the edges of ranges."""
    step, nearest = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    edges = df.groupBy(*keys, rng).agg(nearest(value, "__t").alias("__edge"))
    beyond = edges.select(*keys, rng, step("__edge").over(Window.partitionBy(*keys).orderBy(rng)).alias("__beyond"))
    near = df.withColumn(out, step(value).over(Window.partitionBy(*keys, rng).orderBy("__t")))
    return near.join(beyond, [*keys, rng], "left").withColumn(out, F.coalesce(out, "__beyond")).drop("__beyond")


def ranks_skew_safe(df: DataFrame, key: str, value: str, tie_breaker: str) -> DataFrame:
    """row_num, rnk and dense_rnk per ``key`` by ``value`` descending (NULLs last).

    Every key is cut into value ranges. Equal values share a range, so ranks
    inside a range plus the row and distinct value counts of the ranges above
    it equal the ranks over the whole key.
    """
    v = F.col(value)
    d = with_even_ranges(df, v, BUCKET).withColumn(BUCKET, -F.col(BUCKET))
    local = ranks(d, [key, BUCKET], [v.desc_nulls_last()], [F.col(tie_breaker)])
    stats = d.groupBy(key, BUCKET).agg(
        F.count(F.lit(1)).alias("__rows"),
        (F.count_distinct(v) + F.max(F.when(v.isNull(), 1).otherwise(0))).alias("__vals"),
    )
    w = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        key, BUCKET,
        F.coalesce(F.sum("__rows").over(w), F.lit(0)).alias("__rows_before"),
        F.coalesce(F.sum("__vals").over(w), F.lit(0)).alias("__vals_before"),
    )
    out = local.join(offsets, [key, BUCKET])
    return out.select(
        *df.columns,
        (F.col("row_num") + F.col("__rows_before")).cast("int").alias("row_num"),
        (F.col("rnk") + F.col("__rows_before")).cast("int").alias("rnk"),
        (F.col("dense_rnk") + F.col("__vals_before")).cast("int").alias("dense_rnk"),
    )
