"""Storage layout jobs: clustered rewrites of the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import utc_date
from tablewright.operators.windows import ordered_index
from tablewright.plans.common import table
from tablewright.session import fresh_path
from tablewright.sources.sinks import cluster_by_curve, data_files
from tablewright.sources.sinks import cluster_rewrite as rewrite


def cluster_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order feed rewritten to a new location, clustered by market, store and day."""
    feed = table(spark, tables_dir, "order_feed")
    out = fresh_path(spark, "orders_clustered")
    rewrite(feed, out, [F.col("market"), F.col("store_id"), utc_date("event_time")])
    return spark.read.parquet(out)


def cluster_by_customer_and_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order feed stored along a curve over customers and days; per file, which of them it holds."""
    feed = table(spark, tables_dir, "order_feed")
    size = sum(data_files(spark, f"{tables_dir.rstrip('/')}/order_feed.parquet").values())
    out = fresh_path(spark, "orders_by_customer_and_day")
    cluster_by_curve(feed, out, [F.col("customer_id"), F.unix_date(utc_date("event_time"))], max(64, size >> 27))
    stored = spark.read.parquet(out).withColumn("file", F.col("_metadata.file_path"))
    day = utc_date("event_time")
    files = stored.groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("customer_id").alias("customer_from"),
        F.max("customer_id").alias("customer_to"),
        F.min(day).alias("day_from"),
        F.max(day).alias("day_to"),
    )
    return ordered_index(files, [F.col("file")], "file_no").select("file_no", *files.columns[1:])
