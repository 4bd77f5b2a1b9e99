"""Versioned rows: current versions, exact repeats and duplicate keys.

A landed feed holds several versions of a business key (corrections) and
exact repeats (a file loaded twice). These operators reduce or describe them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER_LINE_KEY = ("order_id", "line_no")


def latest_version(
    df: DataFrame,
    keys: Sequence[str] = ORDER_LINE_KEY,
    order_by: str = "event_time",
) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_by`` value.

    Rows tying on the greatest value must be identical, so any one is kept.
    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most one row per key, however many
    versions or repeats a key has.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc())
    return (
        df.withColumn("__rn", F.row_number().over(w))
        .filter(F.col("__rn") == 1)
        .drop("__rn")
    )


def dedupe_exact(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULL equals NULL); partial aggregation before the shuffle."""
    return df.dropDuplicates()


def duplicate_keys(
    df: DataFrame, keys: Sequence[str] = ORDER_LINE_KEY, version_col: str = "event_time"
) -> DataFrame:
    """Keys occurring more than once: rows, distinct versions and exact repeats.

    Two aggregations, both with map-side combine: first per distinct row,
    then per key, so no key's rows are ever gathered in one task.
    """
    cols = df.columns
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy(*keys)
        .agg(
            F.sum("__n").cast("bigint").alias("rows"),
            F.count_distinct(version_col).alias("versions"),
            F.count(F.lit(1)).alias("__distinct"),
        )
        .filter(F.col("rows") > 1)
        .select(
            *keys,
            "rows",
            "versions",
            (F.col("rows") - F.col("__distinct")).alias("repeated_rows"),
        )
    )
