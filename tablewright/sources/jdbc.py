"""Database sources and sinks over JDBC.

Reads split the key range into parallel partitions; writes use batched
inserts from every task. Connection options (URL, driver, credentials) come
from the caller, never from this library.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, props: Mapping[str, str]) -> tuple[int, int]:
    """Smallest and largest key, from one small query pushed to the database."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=dict(props)).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    partitions: int,
    props: Mapping[str, str],
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a whole table in ``partitions`` parallel ranges of an integer key.

    Spark's stride partitioning puts keys below the lower bound in the first
    range and keys above the upper bound in the last, so no row is lost or
    read twice at the edges, however far an outlying key lies.
    """
    lo, hi = bounds or key_bounds(spark, url, table, key, props)
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=partitions,
        properties=dict(props),
    )


def publish_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    props: Mapping[str, str],
    partitions: int = 8,
    batch_size: int = 10_000,
) -> None:
    """Replace a table's contents: truncate it (keeping its definition) and insert in batches."""
    (
        df.repartition(partitions)
        .write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=dict(props))
    )
