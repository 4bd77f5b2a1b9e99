"""Deal rows out by ranges of a key, so that neighbours in key order meet in one task.

Range bounds come from a bounded set of keys, the ones with the smallest
hashes. They decide only how even the ranges are, never which rows take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_RANGE = 40


def range_bounds(rows: DataFrame, key: str, ranges: int) -> list:
    """At most ``ranges - 1`` ascending keys that cut the rows into ranges of about equal size."""
    keys = rows.select(key).where(F.col(key).isNotNull())
    picked = sorted(r[0] for r in keys.orderBy(F.xxhash64(key), key).limit(KEYS_PER_RANGE * ranges).collect())
    return sorted({picked[len(picked) * k // ranges] for k in range(1, ranges)}) if picked else []


def range_of(key: Column, bounds: list) -> Column:
    """How many bounds are not above the key: a binary search in whole-row expressions. NULL keys give 0."""
    if not bounds:
        return F.lit(0)
    table = F.array(*map(F.lit, bounds))

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2).cast("int")
        above = F.coalesce(F.get(table, middle) <= key, F.lit(False)) & (state["low"] < state["high"])
        return F.struct(
            F.when(above, middle + 1).otherwise(state["low"]).alias("low"),
            F.when(above, state["high"]).otherwise(F.least(middle, state["high"])).alias("high"),
        )

    start = F.struct(F.lit(0).alias("low"), F.lit(len(bounds)).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(len(bounds).bit_length() + 1)), start, halve, lambda s: s["low"])


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_neighbours(rows: DataFrame, key: str, *ties: str, previous: bool = False) -> DataFrame:
    """Deal out rows by ranges of ``key`` so that each row is followed by the next one in its task.

    Adds ``role``: 0 for a row itself; 1 for the copy of a range's first row that
    follows the range before it; with ``previous``, -1 for the copy of a range's
    last row that precedes the range after it. The order is a circle: the first
    row follows the last. Rows arrive by role, then key, then ``ties``.
    """
    bounds = range_bounds(rows, key, shuffle_partitions(rows))
    kind = rows.schema[key].dataType
    rows = rows.withColumn("range", range_of(F.col(key), bounds))
    own = F.struct(F.col(key))
    ends = {r["range"]: r for r in rows.groupBy("range").agg(F.min(own)[key].alias("first"), F.max(own)[key].alias("last")).collect()}
    filled = sorted(ends) or [0]
    size = filled[-1] + 1

    def copies(end: str, to: dict[int, int], role: int) -> Column:
        keys = F.array(*[F.lit(ends[k][end] if k in ends else None).cast(kind) for k in range(size)])
        places = F.array(*[F.lit(to.get(k, 0)) for k in range(size)])
        copy = F.array(F.struct(F.get(places, F.col("range")).alias("to"), F.lit(role).alias("role")))
        return F.when(F.col(key).eqNullSafe(F.get(keys, F.col("range"))), copy).otherwise(F.slice(copy, 1, 0))

    goes = [F.array(F.struct(F.col("range").alias("to"), F.lit(0).alias("role"))), copies("first", dict(zip(filled, [filled[-1], *filled])), 1)]
    if previous:
        goes.append(copies("last", dict(zip(filled, [*filled[1:], filled[0]])), -1))
    return (
        rows.withColumn("goes", F.explode(F.concat(*goes)))
        .withColumn("role", F.col("goes.role"))
        .repartitionById(size, F.col("goes.to"))
        .drop("goes", "range")
        .sortWithinPartitions("role", key, *ties)
    )


def with_other_neighbours(rows: DataFrame, key: str, kinds: DataFrame) -> DataFrame:
    """Deal out rows by ranges of ``key`` so that each run of rows of one kind meets the rows of another kind around it.

    ``kinds`` has the key and the ``kind`` of every row; rows with equal keys are
    of one kind. It is read three times. Adds ``role``: 0 for a row itself; -1 and 1
    for the copies of the nearest row before a range that differs from its first
    row, and of the nearest one after it that differs from its last row, however
    many ranges a run fills. Rows arrive by role, then key.
    """
    bounds = range_bounds(kinds, key, shuffle_partitions(rows))
    kinds = kinds.withColumn("range", range_of(F.col(key), bounds))
    own = F.struct(F.col(key).alias("key"), "kind")
    ends = kinds.groupBy("range").agg(F.min(own).alias("first"), F.max(own).alias("last"))
    other = lambda end: F.when(F.col("kind") != F.col(end)["kind"], own)
    found = kinds.join(F.broadcast(ends), "range").groupBy("range").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min(other("first")).alias("after_first"), F.max(other("last")).alias("before_last")
    )
    ranges = sorted(found.collect(), key=lambda r: r["range"])

    copies: dict[str, list[tuple[int, int]]] = {}
    for role, order, end, near, inner in ((1, ranges[::-1], "last", "first", "after_first"), (-1, ranges, "first", "last", "before_last")):
        wanted = None
        for beside, one in zip(order, order[1:]):
            if beside[near]["kind"] != one[end]["kind"]:
                wanted = beside[near]
            elif beside[inner]:
                wanted = beside[inner]
            if wanted:
                copies.setdefault(wanted["key"], []).append((one["range"], role))
    kind = rows.schema[key].dataType.simpleString()
    goes = rows.sparkSession.createDataFrame(list(copies.items()), f"`{key}` {kind}, copies array<struct<to: int, role: int>>")
    itself = F.array(F.struct(range_of(F.col(key), bounds).cast("int").alias("to"), F.lit(0).alias("role")))
    return (
        rows.join(F.broadcast(goes), key, "left")
        .withColumn("goes", F.explode(F.when(F.col("copies").isNull(), itself).otherwise(F.concat(itself, "copies"))))
        .withColumn("role", F.col("goes.role"))
        .repartitionById(len(bounds) + 1, F.col("goes.to"))
        .drop("goes", "copies")
        .sortWithinPartitions("role", key)
    )
