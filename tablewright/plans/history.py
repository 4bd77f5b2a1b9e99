"""Dimension history jobs: change labels, type 1 and type 2 loads, snapshots,
reconciliation and product master data repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators import history as h
from tablewright.operators.windows import with_even_ranges
from tablewright.plans.common import table
from tablewright.session import fresh_path
from tablewright.sources.readers import deliver_changes
from tablewright.sources.sinks import write_run_snapshot
from tablewright.sources.tables import scan_current

DIM_KEYS = ["customer_id"]
DIM_TRACKED = ["customer_name", "city", "country", "tier"]
DIM_UNTRACKED = ["loyalty_points"]
DIM_SCOPE = ["market"]


def classify_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INSERT / UPSERT / DELETE / NO ACTION per key for every snapshot after a market's first."""
    snaps = table(spark, tables_dir, "dim_snapshots")
    tl = h.classify_snapshot_timeline(snaps, DIM_KEYS, DIM_TRACKED, DIM_SCOPE)
    firsts = snaps.groupBy("market").agg(F.min("snapshot_date").alias("__first"))
    return (
        tl.join(F.broadcast(firsts), "market")
        .filter(F.col("snapshot_date") > F.col("__first"))
        .select("market", "snapshot_date", "customer_id", "action")
    )


def scd2_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 history of the customer profile dimension from all monthly snapshots."""
    snaps = table(spark, tables_dir, "dim_snapshots")
    out = h.scd2_from_snapshots(snaps, DIM_KEYS, DIM_TRACKED, DIM_UNTRACKED, DIM_SCOPE)
    return out.select(
        "market", "customer_id", *DIM_TRACKED, *DIM_UNTRACKED, "flag", "valid_from", "valid_to"
    )


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("loyalty_points", T.LongType()),
        T.StructField("flag", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)


def load_dimension_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the customer dimension from every stored snapshot and report each run's counts."""
    return load_customer_dimension(spark, table(spark, tables_dir, "dim_snapshots"), fresh_path(spark, "dim_load"))


def load_customer_dimension(spark: SparkSession, snaps: DataFrame, root: str) -> DataFrame:
    """Run the configured type 2 load for each snapshot date; returns the load log.

    Each run applies one snapshot date to the stored history for the markets
    it carries (each market its own scope). Under ``root`` it writes the next
    history version, the incoming rows and its counts per market, all tagged
    with the run. Running a date again replaces what that run wrote by the
    same rows, so it changes nothing.
    """
    from tablewright.sources.loads import LoadConfig, load_with_history

    config = LoadConfig(
        mode="scd2", keys=DIM_KEYS, untracked=DIM_UNTRACKED, scope=DIM_SCOPE, latest_by="extracted_at"
    )
    dates = [r[0] for r in snaps.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    before = f"{root}/history/start"
    spark.createDataFrame([], HISTORY_SCHEMA).write.mode("ignore").parquet(before)
    for day in dates:
        run_id = day.strftime("%Y%m%d")
        incoming = snaps.filter(F.col("snapshot_date") == F.lit(day))
        after = f"{root}/history/{run_id}"
        counts = load_with_history(spark, incoming, config, run_id, before, after, f"{root}/incoming", day)
        logged = counts.drop("run_id").withColumn("snapshot_date", F.lit(day))
        write_run_snapshot(logged, f"{root}/log", run_id, logged.columns)
        before = after
    return spark.read.parquet(f"{root}/log").select(
        "snapshot_date", F.col("scope").alias("market"), "incoming_rows", "inserted", "updated",
        "deleted", "unchanged",
    )


def write_dimension_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each snapshot date as a run-tagged copy; every run is executed twice."""
    snaps = table(spark, tables_dir, "dim_snapshots")
    path = fresh_path(spark, "dim_snapshot_store")
    cols = ["market", "customer_id", "customer_name", "city", "country", "tier"]
    dates = [r[0] for r in snaps.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    for day in dates:
        run = snaps.filter(F.col("snapshot_date") == F.lit(day))
        for _attempt in range(2):
            write_run_snapshot(run, path, day.strftime("%Y%m%d"), cols, ("run_id", "market"))
    return spark.read.parquet(path).select(*cols, F.col("run_id").cast("string").alias("run_id"))


def scd2_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 history of customer profiles from the change feed."""
    changes = with_even_ranges(table(spark, tables_dir, "profile_changes"), F.col("change_time"), "time_range")
    return h.scd2_from_changes(
        changes, ["customer_id"], ["customer_name", "city", "country"], "change_time", "change_id",
        bucket=F.col("time_range"),
    )


def scd1_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names and countries overwritten by each customer's latest change."""
    customers = table(spark, tables_dir, "customer_master")
    changes = table(spark, tables_dir, "profile_changes")
    return h.scd1_upsert(
        customers,
        changes,
        "customer_id",
        {"customer_name": "customer_name", "country": "country", "updated_at": "change_time"},
        [F.col("change_time").desc(), F.col("change_id").desc()],
    )


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows new or changed and rows removed between consecutive snapshots per market."""
    snaps = table(spark, tables_dir, "dim_snapshots")
    return h.multiset_diff_counts(
        snaps, ["market"], "snapshot_date", ["customer_id", "customer_name", "city", "country", "tier"]
    )


def new_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of the extract that no dimension snapshot has ever carried."""
    customers = table(spark, tables_dir, "customer_master").select("customer_id", "market")
    seen = table(spark, tables_dir, "dim_snapshots").select("customer_id").filter(
        F.col("customer_id").isNotNull()
    )
    return customers.join(seen, "customer_id", "left_anti")


def scan_current_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension without superseded versions; deleted rows stay."""
    return scan_current(table(spark, tables_dir, "product_master"), "state")


def canonical_brand_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product row with its brand code's highest-ranked name."""
    products = table(spark, tables_dir, "product_master")
    return h.canonical_names(products, "brand_code", "brand_name", "brand_rank").select(
        "product_key", "brand_code", "brand_name"
    )


def canonical_brand_names_deleted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand names repaired on deleted product rows, preferring active names."""
    products = table(spark, tables_dir, "product_master")
    return h.canonical_names_deleted(products, "brand_code", "brand_name", "brand_rank").select(
        "product_key", "brand_code", "brand_name"
    )


ORDER_TARGET_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("market", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(12, 2)),
        T.StructField("total_amount", T.DecimalType(18, 2)),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("required_date", T.DateType()),
        T.StructField("shipped_date", T.DateType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("sales_channel", T.StringType()),
    ]
)


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed's schema against the curated target, with values each retype loses."""
    return h.schema_drift(table(spark, tables_dir, "order_feed"), ORDER_TARGET_SCHEMA)


SNAPSHOT_COMPARED = ["customer_id", "customer_name", "city", "country", "tier"]


def removed_dimension_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each snapshot that the market's next snapshot no longer carries.

    The previous snapshot's rows are tagged with the next snapshot date and
    one multiset difference (EXCEPT ALL, NULL equal to NULL, repeats
    counted) is taken against all snapshots at once.
    """
    from pyspark.sql import Window

    snaps = table(spark, tables_dir, "dim_snapshots")
    dates = snaps.select("market", "snapshot_date").distinct()
    following = dates.select(
        "market", "snapshot_date",
        F.lead("snapshot_date").over(Window.partitionBy("market").orderBy("snapshot_date")).alias("__next"),
    )
    earlier = (
        snaps.join(F.broadcast(following), ["market", "snapshot_date"])
        .filter(F.col("__next").isNotNull())
        .select("market", F.col("__next").alias("snapshot_date"), *SNAPSHOT_COMPARED)
    )
    return earlier.exceptAll(snaps.select("market", "snapshot_date", *SNAPSHOT_COMPARED))


def customer_records_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records of the extract and of the change feed stacked by column name.

    Columns one source lacks are NULL in its rows; ``record_source`` says
    where each row came from.
    """
    extract = table(spark, tables_dir, "customer_master").withColumn("record_source", F.lit("extract"))
    changes = table(spark, tables_dir, "profile_changes").select(
        "customer_id", "customer_name", "city", "country",
        F.col("change_time").alias("updated_at"), "source_system",
        F.lit("change_feed").alias("record_source"),
    )
    return extract.unionByName(changes, allowMissingColumns=True)


def deliver_unread_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of the customer dimension as two consumers read them: one every month, one every third."""
    snaps, root = table(spark, tables_dir, "dim_snapshots"), fresh_path(spark, "dim_readers")
    columns = ["market", "customer_id", "customer_name", "city", "country", "tier"]
    dates = [r[0] for r in snaps.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    for n, day in enumerate(dates, 1):
        for consumer in ("monthly", "quarterly") if n % 3 == 0 else ("monthly",):
            for _attempt in range(2):  # the second one finds nothing unread
                deliver_changes(snaps, "snapshot_date", day, columns, consumer, root)
    return spark.read.parquet(f"{root}/delivered").select("consumer", "snapshot_date", "change", *columns)
