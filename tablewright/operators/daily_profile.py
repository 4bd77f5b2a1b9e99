"""Column profiles kept current from stored daily statistics.

Each day's statistics are computed once, from that day's rows alone. Counts,
extremes and sums add up over days, and distinct values are kept as HyperLogLog
sketches, which merge. So the profile of any day follows from the stored
statistics, however long the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: 2 ** 14 registers: distinct counts are within 2.5% in 99.7 of 100 cases.
SKETCH_BITS = 14


def daily_statistics(rows: DataFrame, day: str) -> DataFrame:
    """Per value of the column ``day`` and other column: counts, extremes, sum and a sketch of distinct values."""

    def statistics(field: T.StructField) -> Column:
        c = F.col(f"`{field.name}`")
        number = c.cast("double") if isinstance(field.dataType, T.NumericType) else F.lit(None).cast("double")
        # the sketch would leave out empty text
        text = F.concat(F.lit("="), c.cast("string"))
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(c.isNull()).alias("nulls"),
            F.hll_sketch_agg(text, F.lit(SKETCH_BITS)).alias("sketch"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            F.sum(number).alias("total"),
        )

    columns = [statistics(f) for f in rows.schema.fields if f.name != day]
    return rows.groupBy(day).agg(F.array(*columns).alias("__columns")).select(day, F.inline("__columns"))


def add_days(rows: DataFrame, day: str, path: str) -> None:
    """Store the statistics of the days in ``rows``, in place of any stored for them before."""
    daily_statistics(rows, day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)


def profiles_by_day(stored: DataFrame, day: str) -> DataFrame:
    """Per stored day and column, the profile of all rows up to the end of that day."""
    so_far = Window.partitionBy("column_name").orderBy(day)
    values = F.sum(F.col("rows") - F.col("nulls")).over(so_far)
    return stored.select(
        day,
        "column_name",
        F.sum("rows").over(so_far).alias("rows"),
        F.sum("nulls").over(so_far).alias("nulls"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("distinct_values"),
        F.min("min_value").over(so_far).alias("min_value"),
        F.max("max_value").over(so_far).alias("max_value"),
        (F.sum("total").over(so_far) / values).alias("mean"),
    )
