"""Consumers that read a versioned table by its changes, each from where it stopped."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSITIONS = "consumer string, version date, read_at timestamp"


def last_read(spark: SparkSession, root: str, consumer: str) -> _dt.date | None:
    """The version that a consumer read last, from the positions stored under ``root``."""
    spark.createDataFrame([], POSITIONS).write.mode("ignore").parquet(f"{root}/positions")
    positions = spark.read.schema(POSITIONS).parquet(f"{root}/positions")
    return positions.filter(F.col("consumer") == consumer).agg(F.max("version")).first()[0]


def version_changes(table: DataFrame, version_col: str, old: _dt.date | None, new: _dt.date, columns: Sequence[str]) -> DataFrame:
    """``change`` ('added' or 'removed') and the values of each row in which two versions differ.

    Versions are compared as multisets in one aggregation: copies in the new
    version count up, those in the old one down. Without an old version every
    row is added.
    """
    both = table.filter(F.col(version_col).isin([v for v in (old, new) if v]))
    copies = both.groupBy(*columns).agg(F.sum(F.when(F.col(version_col) == F.lit(new), 1).otherwise(-1)).alias("__copies"))
    differing = copies.filter("__copies != 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.abs("__copies"))))
    return differing.select(F.when(F.col("__copies") > 0, "added").otherwise("removed").alias("change"), *columns)


def deliver_changes(table: DataFrame, version_col: str, version: _dt.date, columns: Sequence[str], consumer: str, root: str) -> bool:
    """Deliver what changed since the version this consumer read last; False if it has read ``version`` already.

    The rows go to the consumer's folder for that version under ``root``, and
    only then is the position stored. A delivery that failed in between is
    written again in the same place, so nothing arrives twice.
    """
    spark = table.sparkSession
    last = last_read(spark, root, consumer)
    if last is not None and last >= version:
        return False
    changes = version_changes(table, version_col, last, version, columns)
    changes.withColumns({"consumer": F.lit(consumer), version_col: F.lit(version)}).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("consumer", version_col).parquet(f"{root}/delivered")
    position = (consumer, version, _dt.datetime.now(_dt.timezone.utc))
    spark.createDataFrame([position], POSITIONS).coalesce(1).write.mode("append").parquet(f"{root}/positions")
    return True
