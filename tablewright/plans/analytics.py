"""Window analytics over the current order lines.

Running and remaining aggregates per customer or store work in ranges of
event_time that hold about equally many lines, so a key as large as the guest
account, or its busiest day, is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators import windows
from tablewright.plans.common import current_lines, table, with_order_day
from tablewright.functions.columns import strict_date
from tablewright.session import stored

MONEY = T.DecimalType(28, 2)
LINE_ORDER = ["event_time", "order_id", "line_no"]


def _lines_by_time(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Current lines with ``time_range``, cut so that each range has about equally many lines."""
    lines = current_lines(spark, tables_dir).select("order_id", "line_no", "event_time", *columns)
    feed = table(spark, tables_dir, "order_feed")
    return windows.with_even_ranges(lines, F.unix_micros("event_time"), "time_range", like=feed)


def rank_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's orders ranked by order total: row number, rank, dense rank.

    Orders are ranked in value ranges, so that a customer with very many of
    them (the guest account) is spread over several tasks.
    """
    lines = current_lines(spark, tables_dir)
    orders = (
        lines.groupBy("order_id")
        .agg(
            F.max("customer_id").alias("customer_id"),
            F.sum("total_amount").cast(MONEY).alias("order_total"),
        )
        .filter(F.col("customer_id").isNotNull())
    )
    ranked = windows.ranks_skew_safe(stored(orders, "order_totals"), "customer_id", "order_total", "order_id")
    return ranked.select("customer_id", "order_id", "order_total", "row_num", "rnk", "dense_rnk")


def second_highest_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines holding their store's second-highest distinct line amount."""
    lines = current_lines(spark, tables_dir).select("store_id", "order_id", "line_no", "total_amount")
    return windows.nth_highest_rows(lines, ["store_id"], "total_amount", 2).select(
        "store_id", "order_id", "line_no", "total_amount"
    )


def running_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current line's customer spend so far (by event time, order, line)."""
    lines = _lines_by_time(spark, tables_dir, "customer_id", "total_amount")
    out = windows.running_sum(
        lines.filter(F.col("customer_id").isNotNull()),
        ["customer_id"],
        [F.col(c) for c in LINE_ORDER],
        "total_amount",
        "running_total",
        bucket=F.col("time_range"),
    )
    return out.select(
        "customer_id", "order_id", "line_no", "event_time",
        F.col("running_total").cast(MONEY).alias("running_total"),
    )


def remaining_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean line amount of the store from each current line to the store's last line."""
    out = windows.remaining_mean(
        _lines_by_time(spark, tables_dir, "store_id", "total_amount"),
        ["store_id"],
        [F.col(c).desc() for c in LINE_ORDER],
        "total_amount",
        "remaining_avg",
        reverse_bucket=-F.col("time_range"),
    )
    return out.select("store_id", "order_id", "line_no", "remaining_avg")


def forward_fill_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing staff ids filled with the store's last known staff id before the line."""
    out = windows.forward_fill(
        _lines_by_time(spark, tables_dir, "store_id", "staff_id"),
        ["store_id"],
        [F.col(c) for c in LINE_ORDER],
        "staff_id",
        "__filled",
        bucket=F.col("time_range"),
    )
    return out.select("store_id", "order_id", "line_no", "event_time", F.col("__filled").alias("staff_id"))


def rolling_daily_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day moving average of daily line counts per market, by rows and by days."""
    daily = (
        with_order_day(current_lines(spark, tables_dir))
        .filter(F.col("order_day").isNotNull())
        .groupBy("market", "order_day")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    by_rows = windows.moving_average_rows(daily, ["market"], "order_day", "lines", 7, "avg_7_rows")
    return windows.moving_average_days(by_rows, ["market"], "order_day", "lines", 7, "avg_7_days")


def store_date_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, the date ranges without orders between its first and last order day."""
    days = table(spark, tables_dir, "order_feed").select(
        "store_id", strict_date("order_date").alias("order_day")
    )
    return windows.date_gaps(days, ["store_id"], "order_day")
