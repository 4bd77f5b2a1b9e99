"""Jobs over the landed order feed: versions, conformance, lookups, reports.

Most jobs start from the current version of every order line (the row with
the greatest event_time per order_id and line_no).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.columns import (
    norm_status,
    period_yyyy0mm,
    period_yyyymm,
    sha256_text,
    utc_date,
)
from tablewright.operators import daily_profile, joins, revisions, versions
from tablewright.operators import quality as q
from tablewright.operators.shaping import load_window, stamp_audit
from tablewright.operators.skew import heavy_key_plan, salted_join
from tablewright.plans.common import (
    CHECK_TIME,
    conform_order_lines,
    current_lines,
    table,
    with_order_day,
    with_status,
)
from tablewright.session import fresh_path, stored

MONEY = T.DecimalType(28, 2)
# An order line's site: its cost centre's prefix, else its plant.
SITE = "CASE WHEN cost_centre IS NOT NULL THEN substring(cost_centre, 1, 4) ELSE plant END"


def latest_order_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of each order line, all columns unchanged."""
    return current_lines(spark, tables_dir)


def dedupe_exact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order feed without rows loaded more than once."""
    return versions.dedupe_exact(table(spark, tables_dir, "order_feed"))


def duplicate_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose key repeats: rows, versions and exact repeats."""
    return versions.duplicate_keys(table(spark, tables_dir, "order_feed"))


def conform_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line cast to the curated types; unparsable values become NULL."""
    return conform_order_lines(table(spark, tables_dir, "order_feed"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market and UTC arrival day: rows, late rows (> 24 h), worst lateness."""
    rows = versions.dedupe_exact(table(spark, tables_dir, "order_feed"))
    lateness = (F.unix_micros("ingested_at") - F.unix_micros("event_time")) / F.lit(3_600_000_000.0)
    return (
        rows.select("market", utc_date("ingested_at").alias("arrival_day"), lateness.alias("h"))
        .groupBy("market", "arrival_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("h") > 24).alias("late_rows"),
            F.max("h").alias("max_late_hours"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


def filter_load_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delta-mode load window on event_time as of 2026-07-01: June 2026."""
    feed = table(spark, tables_dir, "order_feed")
    return load_window(feed, "event_time", "delta", as_of=_dt.date(2026, 7, 1))


def curate_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current, conformed, checked order lines; error lines go to quarantine.

    Rules are loaded and validated before any row is read. The curated and
    quarantine tables are written with a run id and load time, their counts
    recorded, and the curated table is read back.
    """
    from tablewright.plans.quality import record_counts

    rules = q.load_rules(table(spark, tables_dir, "quality_rules"), "orders")
    feed = table(spark, tables_dir, "order_feed")
    conformed = conform_order_lines(versions.latest_version(feed), keep_feed_names=True)
    q.validate_rules(rules, conformed.schema)
    annotated = q.annotate(conformed, rules, as_of=CHECK_TIME, validate=False)
    # One load time fixed on the driver: rows recomputed after a lost executor get the same stamp.
    loaded_at = _dt.datetime.now(_dt.timezone.utc)
    run_id = loaded_at.strftime("%Y%m%d%H%M%S")
    stamped = stamp_audit(annotated, "ORDERS", None, run_id, as_of=loaded_at)
    valid_path = fresh_path(spark, "curated_order_lines")
    quarantine_path = fresh_path(spark, "order_lines_quarantine")
    counts = q.write_split(stamped, valid_path, quarantine_path)
    record_counts(spark, "curate_order_feed", counts)
    curated = spark.read.parquet(valid_path).withColumnRenamed("order_status", "status")
    return curated.select(
        "order_id", "line_no", "customer_id", "market", "store_id", "sku", "quantity",
        "unit_price", "total_amount", "status", "order_date", "required_date",
        "shipped_date", "event_time", "ingested_at",
    )


def enrich_orders_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines with their customer's segment, country and market (left join).

    The lines of very common customers, and those without one, are spread over many tasks.
    """
    lines = current_lines(spark, tables_dir).select("order_id", "line_no", "customer_id")
    cust = table(spark, tables_dir, "customer_master").select(
        "customer_id",
        "segment",
        "country",
        F.col("market").alias("customer_market"),
    )
    plan = heavy_key_plan(table(spark, tables_dir, "order_feed"), "customer_id")
    return salted_join(lines, cust, "customer_id", plan, ["order_id", "line_no"], "left")


def daily_market_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current, non-cancelled lines per market and order day."""
    lines = with_status(with_order_day(current_lines(spark, tables_dir)))
    kept = lines.filter(F.col("status").isNull() | (F.col("status") != "CANCELLED"))
    return kept.groupBy("market", "order_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("total_amount").cast(MONEY).alias("amount"),
        F.max("total_amount").alias("max_amount"),
    )


def fiscal_period_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current line's ISO fiscal year, period and week of its order day."""
    lines = with_order_day(current_lines(spark, tables_dir)).select(
        "order_id", "line_no", "order_day"
    )
    cal = table(spark, tables_dir, "fiscal_calendar")
    return joins.fiscal_period_join(lines, cal, "order_day", "ISO")


def daily_fiscal_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per market and ISO fiscal period from delivered or shipped lines."""
    lines = with_status(with_order_day(current_lines(spark, tables_dir))).filter(
        F.col("status").isin("DELIVERED", "SHIPPED")
    )
    cal = table(spark, tables_dir, "fiscal_calendar")
    dated = joins.fiscal_period_join(lines, cal, "order_day", "ISO").filter(
        F.col("week").isNotNull()
    )
    return dated.groupBy("market", "fiscal_year", "period").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_amount").cast(MONEY).alias("revenue"),
    )


def open_period_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines in months still open on 2026-06-05 (close on the 7th workday)."""
    lines = with_order_day(current_lines(spark, tables_dir))
    cal = table(spark, tables_dir, "fiscal_calendar")
    return joins.open_period_rows(
        lines, cal, "order_day", _dt.date(2026, 6, 5), 7, "ISO"
    ).select("order_id", "line_no", "order_day", period_yyyymm("order_day").alias("period_key"))


def period_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both period-key formats per current line and the market's load start period."""
    lines = with_order_day(current_lines(spark, tables_dir)).filter(
        F.col("order_day").isNotNull()
    )
    first = lines.groupBy("market").agg(
        period_yyyymm(F.add_months(F.trunc(F.min("order_day"), "month"), -1)).alias(
            "previous_period"
        )
    )
    # Stored, so that Spark knows it is small and need not shuffle the lines on a few markets.
    return lines.join(stored(first, "market_starts"), "market").select(
        "order_id",
        "line_no",
        "market",
        period_yyyymm("order_day").alias("period_yyyymm"),
        period_yyyy0mm("order_day").alias("period_yyyy0mm"),
        "previous_period",
    )


def late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market and month, lines whose current version landed after the month had closed.

    Shows how much a closed month was restated: the amounts as they stood on
    its closing day (the seventh workday of the next month) and as they are now.
    """
    feed = table(spark, tables_dir, "order_feed")
    closes = joins.closing_days(table(spark, tables_dir, "fiscal_calendar"))
    late = (
        with_order_day(current_lines(spark, tables_dir))
        .withColumn("order_month", F.trunc("order_day", "month"))
        .join(F.broadcast(closes), "order_month")  # one row a month
        .filter(utc_date("ingested_at") > F.col("closes"))
        .select("order_id", "line_no", "market", "order_month", "closes", F.col("total_amount").alias("now"))
    )
    landed = feed.select(
        F.col("order_id").alias("__order"), F.col("line_no").alias("__line"),
        "event_time", "total_amount", utc_date("ingested_at").alias("landed"),
    )
    same_line = F.col("order_id").eqNullSafe(F.col("__order")) & F.col("line_no").eqNullSafe(F.col("__line"))
    lines = (
        late.join(landed, same_line & (F.col("landed") <= F.col("closes")), "left")
        .groupBy("order_id", "line_no", "market", "order_month", "now")
        .agg(F.count("landed").alias("versions"), F.max_by("total_amount", "event_time").alias("then"))
    )
    amount = lambda name: F.sum(F.coalesce(name, F.lit(0))).cast(MONEY)
    return lines.groupBy("market", "order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("versions") == 0).alias("new_lines"),
        amount("then").alias("closed_amount"),
        amount("now").alias("current_amount"),
    )


def _spend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_lines(spark, tables_dir).filter(
        F.col("customer_id").isNotNull()
        & (norm_status("order_status").isNull() | (norm_status("order_status") != "CANCELLED"))
    )


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty customers with the highest spend on current, non-cancelled lines."""
    spend = _spend_lines(spark, tables_dir).groupBy("customer_id").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("spend")
    )
    top = spend.orderBy(F.col("spend").desc(), F.col("customer_id")).limit(20)
    w = Window.orderBy(F.col("spend").desc(), F.col("customer_id"))
    return top.select(
        F.row_number().over(w).alias("position"), "customer_id", "spend"
    )


def pseudonymous_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per customer under a SHA-256 pseudonym of the id; no raw id leaves."""
    return (
        _spend_lines(spark, tables_dir)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("total_amount").cast(MONEY).alias("spend"),
        )
        .select(sha256_text("customer_id").alias("customer_token"), "lines", "orders", "spend")
    )


def skus_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's skus as sorted, comma-separated text."""
    return current_lines(spark, tables_dir).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.array_join(F.array_sort(F.collect_list("sku")), ",").alias("skus"),
    )


def format_decimals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """unit_price as fixed-point text with two decimals, half-up on the decimal value."""
    from tablewright.functions.text import fixed_point

    feed = table(spark, tables_dir, "order_feed")
    return feed.select(
        "order_id", "line_no", "event_time", fixed_point("unit_price", 2).alias("unit_price"),
        "total_amount",
    )


def repair_json_attrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of the JSON attributes, repairing only text that fails to parse."""
    from tablewright.functions.text import parse_json_repaired

    schema = T.StructType(
        [
            T.StructField("channel", T.StringType()),
            T.StructField("coupon", T.StringType()),
            T.StructField("gift", T.BooleanType()),
            T.StructField("note", T.StringType()),
        ]
    )
    feed = table(spark, tables_dir, "order_feed")
    parsed = parse_json_repaired(F.col("attrs"), schema)
    return feed.select("order_id", "line_no", "event_time", parsed.alias("p")).select(
        "order_id",
        "line_no",
        "event_time",
        "p.value.channel",
        "p.value.coupon",
        "p.value.gift",
        "p.value.note",
        F.col("p.repaired").alias("repaired"),
        F.col("p.parse_ok").alias("parse_ok"),
    )


def profit_centre_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current line's site (cost centre prefix, else plant) and its profit centre."""
    lines = current_lines(spark, tables_dir)
    out = joins.derived_key_lookup(lines, table(spark, tables_dir, "attribute_lookup"), F.expr(SITE))
    return out.select("order_id", "line_no", "site", "profit_centre")


def restore_sku_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current lines' skus with the master's T prefix restored, and whether known."""
    lines = current_lines(spark, tables_dir).select("order_id", "line_no", "sku")
    master = table(spark, tables_dir, "product_master")
    plan = heavy_key_plan(table(spark, tables_dir, "order_feed"), "sku")
    return joins.restore_key_prefix(lines, master, "sku", "sku", plan, ["order_id", "line_no"], "T").select(
        "order_id", "line_no", "sku", "known"
    )


def affordable_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the current products affordable under savings and income limits.

    A product costing c (exact, 2 places) is affordable when
    round(0.2 c) <= savings and round(0.8 c / 6) <= 0.2 income, rounded half
    up. Both tests are monotone in c, so they reduce to c <= budget with
    budget = min(5 savings + 2.49, 7.5 floor(income / 5) + 3.74), in cents.
    """
    buyers = table(spark, tables_dir, "customer_master").filter(
        F.col("monthly_income").isNotNull() & F.col("savings").isNotNull()
    ).select("customer_id", "monthly_income", "savings")
    products = table(spark, tables_dir, "product_master").filter(F.col("state") == "Y")
    cost_cents = (F.col("list_price").cast("decimal(18,2)") * 100).cast("bigint")
    income_fifths = F.floor(F.col("monthly_income").cast("decimal(20,0)") / 5).cast("bigint")
    budget = F.least(
        F.col("savings").cast("bigint") * 500 + 249,
        income_fifths * 750 + 374,
    )
    matched = joins.budget_matches(buyers, products, budget, cost_cents, "sku")
    return matched.select(
        "customer_id",
        F.col("affordable").cast("bigint").alias("affordable"),
        F.col("top_item").alias("top_sku"),
    )


def replace_market_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the SE rows of the order table with SE's current lines, in one new write."""
    from tablewright.sources.sinks import replace_where

    feed = table(spark, tables_dir, "order_feed")
    predicate = F.col("market") == "SE"
    new_rows = versions.latest_version(feed.filter(predicate))
    out = fresh_path(spark, "orders_replaced")
    replace_where(feed, new_rows, predicate, out)
    return spark.read.parquet(out)


def replace_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the market-months present in late staging into the stored table of earlier rows."""
    from tablewright.functions.columns import utc_instant
    from tablewright.operators.history import replace_periods as replace

    feed = table(spark, tables_dir, "order_feed")
    cutoff = utc_instant("2026-07-01T00:00:00")
    period = F.date_format(utc_date("event_time"), "yyyyMM")
    target = fresh_path(spark, "orders_by_period")
    replace(feed.filter(F.col("ingested_at") < cutoff), target, ["market"], period, "earlier")
    replace(feed.filter(F.col("ingested_at") >= cutoff), target, ["market"], period, "late")
    return spark.read.schema(feed.schema).parquet(target).select(*feed.columns)


def upsert_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge lines landed from 2026-06-01 into the current lines landed before it."""
    from tablewright.functions.columns import utc_instant
    from tablewright.operators.history import upsert_latest

    feed = table(spark, tables_dir, "order_feed")
    cutoff = utc_instant("2026-06-01T00:00:00")
    target = versions.latest_version(feed.filter(F.col("ingested_at") < cutoff))
    batch = versions.latest_version(feed.filter(F.col("ingested_at") >= cutoff))
    out = fresh_path(spark, "order_lines_merged")
    upsert_latest(target, batch, ["order_id", "line_no"], "event_time").write.parquet(out)
    return spark.read.parquet(out)


def market_totals_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the daily market totals in a typed catalog table and query it with SQL.

    The table is created if the catalog lacks it (names ignore case; temporary
    views do not count), refilled by an overwriting insert so reruns do not
    duplicate rows, and read back through the SQL interface.
    """
    from tablewright.sources.tables import create_table_if_absent, insert_into

    totals = daily_market_totals(spark, tables_dir)
    name = "daily_market_totals"
    create_table_if_absent(spark, name, totals.schema, fresh_path(spark, name))
    insert_into(totals, name, overwrite=True)
    return spark.sql(f"SELECT * FROM {name}")


def profile_orders_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order feed's column profile after each day of landed rows, from stored daily statistics."""
    feed, path = table(spark, tables_dir, "order_feed"), fresh_path(spark, "order_statistics")
    last = feed.select(F.timestamp_seconds(F.floor(F.unix_timestamp(F.max("ingested_at")) / 86400) * 86400)).first()[0]
    if last is None:
        return daily_profile.profiles_by_day(daily_profile.daily_statistics(feed.withColumn("landed_day", utc_date("ingested_at")), "landed_day"), "landed_day")
    # the earlier days at once, then the last one by itself, as a daily run would
    for rows in (feed.filter(F.col("ingested_at") < F.lit(last)), feed.filter(F.col("ingested_at") >= F.lit(last))):
        daily_profile.add_days(rows.withColumn("landed_day", utc_date("ingested_at")), "landed_day", path)
    return daily_profile.profiles_by_day(spark.read.parquet(path), "landed_day")


def market_total_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision of the daily market totals, by the month whose landed lines caused it."""
    feed, root = table(spark, tables_dir, "order_feed"), fresh_path(spark, "market_totals")
    month = F.trunc(utc_date("ingested_at"), "month")
    lines = with_status(with_order_day(feed)).withColumn("run_month", month)
    last = lines.agg(F.max("run_month")).first()[0]
    # the earlier months at once, then the last one by itself, as a monthly run would
    for rows in (lines.filter(F.col("run_month") < F.lit(last)), lines.filter(F.col("run_month") == F.lit(last))):
        totals = revisions.add_runs(
            rows, "run_month", versions.ORDER_LINE_KEY, "event_time", ["market", "order_day"], "total_amount",
            F.col("status").isNull() | (F.col("status") != "CANCELLED"), root,
        )
    return revisions.revisions(totals, "run_month")
