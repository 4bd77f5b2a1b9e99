"""The sales fact table: current order lines with every key and label that reports group by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import joins
from tablewright.operators.skew import heavy_key_plan, salted_join
from tablewright.plans.common import current_lines, table, with_order_day, with_status
from tablewright.plans.history import scd2_snapshot
from tablewright.plans.orders import SITE
from tablewright.session import fresh_path
from tablewright.sources.loads import LoadConfig, load_with_history

LINE = ["order_id", "line_no"]
FACT = """order_id long, line_no int, market string, store_id long, customer_id long, sku string, product_key long,
customer_tier string, profit_centre string, order_day date, fiscal_year int, period int, status string, quantity int,
amount decimal(18,2)"""


def sales_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per current line, with the product version and customer tier valid on its order day.

    What finds no match is NULL. Very common products and customers are salted.
    """
    feed, products = table(spark, tables_dir, "order_feed"), table(spark, tables_dir, "product_master")
    lines = with_status(with_order_day(current_lines(spark, tables_dir)))
    lines = joins.fiscal_period_join(lines, table(spark, tables_dir, "fiscal_calendar"), "order_day", "ISO")
    lines = joins.derived_key_lookup(lines, table(spark, tables_dir, "attribute_lookup"), F.expr(SITE))
    by_sku = heavy_key_plan(feed, "sku")
    lines = joins.restore_key_prefix(lines, products, "sku", "sku", by_sku, LINE)
    buyer = F.concat_ws("|", "market", F.col("customer_id").cast("string"))
    buyer = F.when(F.col("market").isNotNull() & F.col("customer_id").isNotNull(), buyer)
    facts = lines.select(
        *LINE, "market", "store_id", "customer_id", "sku", "profit_centre", "order_day", "fiscal_year", "period", "status",
        "quantity", F.col("total_amount").alias("amount"), buyer.alias("buyer"),
    )

    valid = lambda start, end: (F.col(start) <= F.col("order_day")) & (F.col("order_day") < F.col(end))
    versions = products.select("sku", "product_key", F.col("valid_from").alias("made_from"), F.col("valid_to").alias("made_to"))
    tiers = scd2_snapshot(spark, tables_dir).select(
        buyer.alias("buyer"), "tier", F.col("valid_from").alias("tier_from"), F.col("valid_to").alias("tier_to")
    )
    matched = salted_join(facts, versions, "sku", by_sku, LINE, "left", valid("made_from", "made_to"))
    by_buyer = heavy_key_plan(feed.select(buyer.alias("buyer")), "buyer")
    matched = salted_join(matched, tiers, "buyer", by_buyer, LINE, "left", valid("tier_from", "tier_to"))
    newest = F.max(F.struct("made_from", "product_key"))["product_key"]
    return matched.groupBy(*facts.columns).agg(newest.alias("product_key"), F.max("tier").alias("customer_tier")).drop("buyer")


def store_facts(facts: DataFrame, path: str) -> DataFrame:
    """Replace the markets that ``facts`` holds in the stored fact table, and return the whole table."""
    spark = facts.sparkSession
    config = LoadConfig("overwrite_partition", partition_by=["market"])
    load_with_history(spark, facts, config, "sales", path, path)
    stored = spark.read.schema(FACT).parquet(path)
    return stored.select(*[c.split()[0] for c in FACT.replace("\n", " ").split(", ")])


def load_sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the sales facts, store them by market and read the table back."""
    return store_facts(sales_facts(spark, tables_dir), fresh_path(spark, "sales_fact"))
