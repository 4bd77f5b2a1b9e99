"""Configured loads, logical input names, published rules and renamed extracts. All rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from tablewright.operators import quality as q
from tablewright.operators.shaping import map_columns
from tablewright.plans import customers, history, orders, sales
from tablewright.plans.common import table
from tablewright.sources.tables import input_sizes


def test_logical_names_resolve_by_alias_or_default_schema(spark, tmp_path):
    for schema, rows in (("raw_area", 3), ("clean_area", 2)):
        path = str(tmp_path / schema)
        spark.range(rows).write.parquet(f"{path}/items")
        spark.sql(f"CREATE DATABASE {schema} LOCATION '{path}'")
        spark.sql(f"CREATE TABLE {schema}.items USING parquet LOCATION '{path}/items'")
    spark.range(1).createOrReplaceTempView("gone")
    got = input_sizes(spark, ["Shop.Items", "other.items", "shop.gone"], {"shop.ITEMS": "clean_area"}, "raw_area")
    assert [tuple(r) for r in got.collect()] == [("Shop.Items", "clean_area.items", 2), ("other.items", "raw_area.items", 3), ("shop.gone", None, None)]
    for schema in ("raw_area", "clean_area"):
        spark.sql(f"DROP TABLE {schema}.items")
        spark.sql(f"DROP DATABASE {schema}")


def test_published_rules_replace_their_set_only_and_check_alike(spark, sf001):
    stored, people = table(spark, sf001, "quality_rules"), table(spark, sf001, "customer_master")
    rules = [
        q.Rule("is_in_list", {"column": "market", "allowed": ["SE", "DE"]}, name="market_list", rule_set="draft"),
        q.Rule("is_in_range", {"column": "age", "min_limit": 18, "max_limit": 65}, name="age_range", rule_set="draft"),
    ]
    once = spark.read.parquet(customers.publish_rules(stored, rules, people.schema, "draft"))
    twice = spark.read.parquet(customers.publish_rules(once, rules, people.schema, "draft"))
    assert once.columns == stored.columns
    assert once.count() == twice.count() == stored.count() + 2
    count = lambda found: sorted(map(tuple, q.rule_summary_table(people, found).collect()), key=str)
    assert count(q.load_rules(twice, "draft")) == count(rules)


def test_extract_maps_back_to_the_stored_table(spark, sf001):
    people = table(spark, sf001, "customer_master")
    extract = customers.finance_customer_extract(spark, sf001)
    assert extract.columns[0] == "customer_no" and "income" in extract.columns
    back = map_columns(extract, customers.FINANCE_NAMES, reverse=True)
    assert back.columns == people.columns
    assert back.exceptAll(people).isEmpty() and people.exceptAll(back).isEmpty()


def test_sales_facts_equal_plain_joins_of_the_single_jobs(spark, sf001):
    line = ["order_id", "line_no"]
    day = orders.fiscal_period_join(spark, sf001).select(*line, "order_day", "fiscal_year", "period")
    sku = orders.restore_sku_prefix(spark, sf001).select(*line, "sku")
    centre = orders.profit_centre_lookup(spark, sf001).select(*line, "profit_centre")
    lines = orders.latest_order_version(spark, sf001).drop("sku").join(day, line).join(sku, line).join(centre, line)
    valid = "valid_from <= order_day AND order_day < valid_to"
    products = lines.join(table(spark, sf001, "product_master").drop("market"), "sku").filter(valid)
    products = products.groupBy(line).agg(F.max_by("product_key", F.struct("valid_from", "product_key")).alias("product_key"))
    tiers = lines.join(history.scd2_snapshot(spark, sf001), ["market", "customer_id"]).filter(valid)
    tiers = tiers.select(*line, F.col("tier").alias("customer_tier"))
    want = lines.join(products, line, "left").join(tiers, line, "left").withColumns(
        {"status": F.upper(F.trim("order_status")), "amount": F.col("total_amount")}
    )
    got = sales.load_sales_fact(spark, sf001)
    assert got.filter("customer_tier is not null and product_key is not null").count() > 100
    want = want.select(got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty()


def test_storing_one_market_leaves_the_others(spark, tmp_path):
    fact = lambda line, market, amount: spark.createDataFrame([(1, line, market, amount)], "order_id long, line_no int, market string, amount double").select(
        *[(F.col(n) if n in ("order_id", "line_no", "market", "amount") else F.lit(None)).cast(t).alias(n) for n, t in (c.split() for c in sales.FACT.replace("\n", " ").split(", "))]
    )
    path = str(tmp_path / "facts")
    sales.store_facts(fact(1, "SE", 5.0).union(fact(2, "NO", 6.0)), path)
    for _ in range(2):
        out = sales.store_facts(fact(1, "SE", 7.5), path)
        assert sorted((r.market, float(r.amount)) for r in out.collect()) == [("NO", 6.0), ("SE", 7.5)]
