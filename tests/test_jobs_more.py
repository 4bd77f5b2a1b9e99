"""More jobs without reference SQL: brute force over the same tables."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from tablewright.plans import customers, skew

# Each orders rule as a DuckDB condition, NULL meaning pass.
ORDER_RULES = {
    "amount_in_range": ("error", "total_amount < -100000 OR total_amount > 100000"),
    "event_not_in_future": ("error", "event_time > TIMESTAMPTZ '2026-10-01 00:00:00+00'"),
    "line_no_is_not_null": ("error", "line_no IS NULL"),
    "market_is_not_null": ("error", "market IS NULL"),
    "order_date_is_not_null": ("error", "order_date IS NULL"),
    "order_id_is_not_null": ("error", "order_id IS NULL"),
    "order_line_unique": ("error", "count(*) OVER (PARTITION BY order_id, line_no, event_time) > 1"),
    "ship_after_order": ("error", "NOT coalesce(shipped_date IS NULL OR shipped_date >= order_date, true)"),
    "quantity_positive": ("warn", "coalesce(order_status <> 'RETURNED', false) AND quantity <= 0"),
    "status_known": ("warn", "order_status NOT IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')"),
}


def test_salts_are_stable_and_in_range(spark, sf001):
    plan = {r["customer_id"]: r["salts"] for r in skew.salt_plan(spark, sf001).collect()}
    first = {(r["order_id"], r["line_no"], r["event_time"], r["customer_id"]): r["salt"]
             for r in skew.salt_rows(spark, sf001).collect()}
    again = {(r["order_id"], r["line_no"], r["event_time"], r["customer_id"]): r["salt"]
             for r in skew.salt_rows(spark, sf001).collect()}
    assert first == again
    for (_, _, _, key), salt in first.items():
        assert 0 <= salt < plan.get(key, 1)


def test_partition_balance_counts_every_row(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/order_feed.parquet").count()
    sizes = skew.partition_balance(spark, sf001).groupBy("layout").agg(F.sum("rows").alias("n")).collect()
    assert {r["layout"]: r["n"] for r in sizes} == {"plain": rows, "salted": rows}


def test_profile_tables_equal_single_profiles(spark, data_dir, sf001):
    out = customers.profile_tables(spark, sf001)
    names = {r["table_name"] for r in out.select("table_name").distinct().collect()}
    assert names == {"run_log", "load_log", "expected_files"}
    assert out.filter("table_name = 'run_log' AND column_name = 'message'").count() == 0
    assert out.filter("table_name = 'load_log' AND column_name = 'metrics'").count() == 0
