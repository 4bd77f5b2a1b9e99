"""Jobs over the customer extract: personal data, text clean-up, profiling."""

from __future__ import annotations

import dataclasses
import fnmatch
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import text
from tablewright.operators import privacy, profile
from tablewright.operators import quality as q
from tablewright.operators.shaping import map_columns, sample_by_key_hash
from tablewright.plans.common import table
from tablewright.session import fresh_path, stored, work_root
from tablewright.sources.sinks import replace_where, write_table

CUSTOMER_POLICY = {
    "email": "mask_domain",
    "ssn": "hash",
    "phone": "mask_last4",
    "dob": "redact",
    "address": "tokenize_deterministic",
}
# What must go from each table once a customer has left.
PERSONAL_COLUMNS = {
    "customer_master": ["customer_name", "email", "ssn", "phone", "dob", "address", "billing_address"],
    "dim_snapshots": ["customer_name", "city"],
    "profile_changes": ["customer_name", "city"],
}
# Stored column name to finance's name for it; the two address columns swap names.
FINANCE_NAMES = {
    "customer_id": "customer_no",
    "customer_name": "full_name",
    "address": "billing_address",
    "billing_address": "address",
    "monthly_income": "income",
    "credit_limit": "limit",
}
AUDIT_TABLE = "customer_audit"
DRAFT_RULES = "customers_draft"
NUMERIC_PROFILE_COLUMNS = ["age", "monthly_income", "savings"]


def pii_protect_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land a raw copy, then write masked silver (all valid) and masked quarantine.

    Only the landing zone ever holds unmasked values. The masking plan reads
    the landed copy once; both outputs and the audit come from one persisted
    projection.
    """
    from pyspark import StorageLevel

    landing = fresh_path(spark, "customers_landing")
    table(spark, tables_dir, "customer_master").write.parquet(landing)
    raw = spark.read.parquet(landing)
    protected = privacy.protect(raw, CUSTOMER_POLICY).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        silver, quarantine = fresh_path(spark, "customers_silver"), fresh_path(spark, "customers_pii_quarantine")
        protected.filter("all_valid").write.parquet(silver)
        protected.filter(~F.col("all_valid")).write.parquet(quarantine)
    finally:
        protected.unpersist()
    _audit_customers(spark, raw)
    return spark.read.parquet(silver).unionByName(spark.read.parquet(quarantine))


def pii_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per protected column: action, valid and invalid counts of this run, which stay in the audit table."""
    return _audit_customers(spark, table(spark, tables_dir, "customer_master"))


def _audit_customers(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """Add this run's rows to the audit table, where each run has a partition of its own, and return them."""
    path = f"{work_root(spark)}/{AUDIT_TABLE}/run_id={uuid.uuid4().hex}"
    write_table(privacy.audit(customers, CUSTOMER_POLICY, "customer_master"), path, "errorifexists")
    return spark.read.parquet(path)


def clean_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No-break spaces become spaces and ends are trimmed in every text column."""
    df = table(spark, tables_dir, "customer_master")
    return df.select(
        *[
            text.clean_whitespace(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def title_case_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer names with each space-separated word capitalised."""
    df = table(spark, tables_dir, "customer_master")
    return df.select("customer_id", text.title_case("customer_name").alias("customer_name"))


def email_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and organisation parts of e-mail addresses shaped first.last@org.tld."""
    df = table(spark, tables_dir, "customer_master").filter(F.col("email").isNotNull())
    parts = text.email_parts("email")
    return df.select(
        "customer_id",
        *[parts[k].alias(k) for k in
          ("first_name", "last_name", "dotted_name", "full_name", "organisation", "domain")],
    )


def tags_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comma-separated interest, with its position; nothing trimmed."""
    df = table(spark, tables_dir, "customer_master")
    return df.select(
        "customer_id", F.posexplode(F.split(F.col("tags"), ",", -1)).alias("position", "tag")
    ).select("customer_id", F.col("position").cast("int").alias("position"), "tag")


def address_token_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared and unshared words of each customer's address and billing address."""
    df = table(spark, tables_dir, "customer_master").filter(
        F.col("address").isNotNull() & F.col("billing_address").isNotNull()
    )
    shared, only = text.token_overlap("address", "billing_address")
    return df.select(
        "customer_id", shared.cast("int").alias("shared_tokens"), only.alias("only_in_one")
    )


def sample_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable 30% sample by MD5 bucket of the id, capped at the 1,000 smallest buckets."""
    df = table(spark, tables_dir, "customer_master")
    return sample_by_key_hash(df, "customer_id", 0.3, 1000)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact whole-table profile of every customer column."""
    return profile.profile_columns(table(spark, tables_dir, "customer_master"))


def profile_columns_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the large order feed with sketched distinct counts."""
    return profile.profile_columns(table(spark, tables_dir, "order_feed"), approximate=True)


def profile_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier-excluding bounds of the numeric customer columns (2.5 sigma)."""
    return profile.profile_bounds(
        table(spark, tables_dir, "customer_master"), NUMERIC_PROFILE_COLUMNS, 2.5
    )


def suggest_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules proposed from the whole-table customer profile."""
    df = table(spark, tables_dir, "customer_master")
    prof = profile.profile_columns(df)
    bounds = profile.profile_bounds(df, NUMERIC_PROFILE_COLUMNS, 2.5)
    return profile.suggest_rules(df, prof, bounds)


def publish_suggested_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the suggested customer rules as the draft rule set, in place of its earlier rules."""
    customers, stored_rules = (table(spark, tables_dir, t) for t in ("customer_master", "quality_rules"))
    rules = profile.rules_from_suggestions(suggest_rules(spark, tables_dir), customers.schema)
    rules = [dataclasses.replace(r, rule_set=DRAFT_RULES) for r in rules]
    path = publish_rules(stored_rules, rules, customers.schema, DRAFT_RULES)
    return spark.read.parquet(path).select(
        "run_config_name", F.col("name").alias("rule_name"), "criticality", F.col("check.function").alias("function"), "filter"
    )


def publish_rules(stored_rules: DataFrame, rules: list[q.Rule], checked: T.StructType, rule_set: str) -> str:
    """Write the next version of a rule table, with one rule set replaced; returns its path."""
    q.validate_rules(rules, checked)
    path = fresh_path(stored_rules.sparkSession, "quality_rules")
    new = q.rules_table(stored_rules.sparkSession, rules)
    replace_where(stored_rules, new, F.col("run_config_name") == rule_set, path)
    return path


def finance_customer_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table under finance's column names; the copy they return gets the stored names again."""
    extract = stored(map_columns(table(spark, tables_dir, "customer_master"), FINANCE_NAMES), "finance_extract")
    stored(map_columns(extract, FINANCE_NAMES, reverse=True), "finance_returned")
    return extract


def score_expectations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows passing and failing each suggested customer rule."""
    df = table(spark, tables_dir, "customer_master")
    suggestions = suggest_rules(spark, tables_dir)
    rules = profile.rules_from_suggestions(suggestions, df.schema)
    return q.rule_summary_table(df, rules)


def list_tables(spark: SparkSession, tables_dir: str) -> list[str]:
    """Names of the Parquet tables in a folder, from a file listing (contents unread)."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(tables_dir)
        .select(F.regexp_extract("path", r"/([^/]+?)\.parquet(/.*)?$", 1).alias("name"))
        .distinct()
    )
    return sorted({r[0] for r in listing.collect() if r[0]})


def profile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile tables matching '*_log' or '*_files'; run_log leaves out its message text."""
    patterns = ["*_log", "*_files"]
    options = {"run_log": {"exclude": ["message"]}}
    names = [n for n in list_tables(spark, tables_dir) if any(fnmatch.fnmatch(n, p) for p in patterns)]
    out = None
    for name in names:
        opts = {"exclude": [], "approximate": False, **options.get(name, {})}
        prof = profile.profile_columns(table(spark, tables_dir, name), **opts).select(
            F.lit(name).alias("table_name"), "*"
        )
        out = prof if out is None else out.unionByName(prof)
    return out


def erase_departed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set the personal columns of customers who left the dimension to NULL in all tables, and count what was erased."""
    snapshots = table(spark, tables_dir, "dim_snapshots")
    last_seen = snapshots.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("snapshot_date").alias("last_seen"))
    latest = snapshots.agg(F.max("snapshot_date")).first()[0]
    gone = F.coalesce(F.col("last_seen") < F.lit(latest), F.lit(latest is not None))
    departed = stored(last_seen.filter(gone).select("customer_id"), "departed_customers")
    erased = []
    for name, columns in PERSONAL_COLUMNS.items():
        counts = privacy.erase(table(spark, tables_dir, name), departed, "customer_id", columns, fresh_path(spark, f"{name}_erased"))
        erased += [(name, c, counts[""], counts[c]) for c in columns]
    return spark.createDataFrame(erased, "table_name string, column_name string, customer_rows long, erased_values long")
