"""Shared inputs of the ready-made jobs: tables, the current order lines, constants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import norm_status, strict_date
from tablewright.operators.versions import latest_version
from tablewright.sources.tables import read_table

# The fixed "now" of the quality checks on the curation tables.
CHECK_TIME = "2026-10-01T00:00:00"

CURATED_ORDER_LINE = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("market", T.StringType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(12, 2)),
        T.StructField("total_amount", T.DecimalType(18, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("required_date", T.DateType()),
        T.StructField("shipped_date", T.DateType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every order line (greatest event_time per line)."""
    return latest_version(table(spark, tables_dir, "order_feed"))


def with_order_day(df: DataFrame) -> DataFrame:
    return df.withColumn("order_day", strict_date("order_date"))


def with_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", norm_status("order_status"))


def conform_order_lines(df: DataFrame, keep_feed_names: bool = False) -> DataFrame:
    """Cast order lines to the curated types (status normalised, dates strict).

    With ``keep_feed_names`` the status column keeps its feed name
    ``order_status`` so rules written against the feed still apply.
    """
    from tablewright.operators.shaping import conform_schema

    status_name = "order_status" if keep_feed_names else "status"
    target = T.StructType(
        [
            T.StructField(status_name if f.name == "status" else f.name, f.dataType)
            for f in CURATED_ORDER_LINE.fields
        ]
    )
    return conform_schema(
        df,
        target,
        transforms={status_name: norm_status(F.col("order_status"))},
    )
