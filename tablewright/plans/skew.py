"""Skew jobs on the order feed, whose guest account and big buyers are hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import skew
from tablewright.plans.common import table

ROW_ID = ["order_id", "line_no", "event_time"]


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "order_feed")


def hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer keys heavy enough to skew joins: count >= max(1000, 50 x median)."""
    return skew.hot_keys(_feed(spark, tables_dir), "customer_id")


def hot_keys_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot customer keys estimated from a repeatable 10% row sample, scaled up."""
    out = skew.hot_keys(
        _feed(spark, tables_dir), "customer_id", sample_fraction=0.1, sample_id=ROW_ID
    )
    return out.withColumnRenamed("rows", "estimated_rows")


def salt_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salts per hot key so no task gets more than 200,000 of its rows (at most 256)."""
    plan = skew.salt_plan(skew.hot_keys(_feed(spark, tables_dir), "customer_id"), 200_000, 256)
    return plan.select("customer_id", "rows", "salts")


def _plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skew.materialize_plan(salt_plan(spark, tables_dir), "customer_id")


def salt_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with its salt (0 unless its customer key is hot)."""
    feed = _feed(spark, tables_dir).select("order_id", "line_no", "event_time", "customer_id")
    return skew.salt_rows(feed, "customer_id", _plan(spark, tables_dir), ROW_ID)


def replicate_hot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows copied once per salt of their key."""
    cust = table(spark, tables_dir, "customer_master").select(
        "customer_id", "customer_name", "segment"
    )
    return skew.replicate_rows(cust, "customer_id", _plan(spark, tables_dir)).select(
        "customer_id", "salt", "customer_name", "segment"
    )


def salted_order_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines joined to customers with hot keys salted; equals the plain inner join."""
    feed = _feed(spark, tables_dir).select("order_id", "line_no", "event_time", "customer_id")
    cust = table(spark, tables_dir, "customer_master").select(
        "customer_id", "customer_name", "segment"
    )
    joined = skew.salted_join(feed, cust, "customer_id", _plan(spark, tables_dir), ROW_ID)
    return joined.select("order_id", "line_no", "event_time", "customer_id", "customer_name", "segment")


def partition_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per shuffle partition when redistributed by plain and by salted customer key."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    feed = _feed(spark, tables_dir)
    salted = skew.salt_rows(feed, "customer_id", _plan(spark, tables_dir), ROW_ID)
    plain = skew.partition_sizes(feed, partitions, ["customer_id"]).withColumn(
        "layout", F.lit("plain")
    )
    spread = skew.partition_sizes(salted, partitions, ["customer_id", "salt"]).withColumn(
        "layout", F.lit("salted")
    )
    return plain.unionByName(spread).select("layout", "partition_id", "rows")
