"""Scanning tables by name from a folder of Parquet tables or the catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def resolve_inputs(
    spark: SparkSession, names: Iterable[str], aliases: Mapping[str, str], default_schema: str
) -> dict[str, str | None]:
    """The catalog table behind each logical input name, or None where there is none.

    A name's last part is the table. Its schema comes from ``aliases`` (name to
    schema, matched ignoring case), else it is the default one; no other
    schema is tried.
    """
    schemas = {name.lower(): schema for name, schema in aliases.items()}
    found = {}
    for name in names:
        stored = f"{schemas.get(name.lower(), default_schema)}.{name.rsplit('.', 1)[-1]}".lower()
        found[name] = stored if spark.catalog.tableExists(stored) else None
    return found


def input_sizes(
    spark: SparkSession, names: Iterable[str], aliases: Mapping[str, str], default_schema: str
) -> DataFrame:
    """(input_name, stored_table, rows) per logical name; the last two are NULL for a missing table."""
    parts = []
    for name, stored in resolve_inputs(spark, names, aliases, default_schema).items():
        source = spark.table(stored) if stored else spark.range(0)
        count = F.count(F.lit(1)) if stored else F.max("id")
        parts.append(source.agg(count.alias("rows")).select(
            F.lit(name).alias("input_name"), F.lit(stored).cast("string").alias("stored_table"), "rows"
        ))
    return reduce(DataFrame.union, parts)


def scan_current(df: DataFrame, flag_col: str = "state") -> DataFrame:
    """A dimension without superseded ('N') versions; deleted ('D') rows stay visible.

    Rows with a NULL flag are dropped too: only 'Y' and 'D' (exact case) pass.
    The predicate is a plain IN, so it reaches the Parquet scan.
    """
    return df.filter(F.col(flag_col).isin("Y", "D"))


def table_exists(spark: SparkSession, name: str) -> bool:
    """A catalog table of that name exists; case is ignored and temporary views do not count."""
    low = name.lower()
    return any(t.name.lower() == low and not t.isTemporary for t in spark.catalog.listTables())


def create_table_if_absent(spark: SparkSession, name: str, schema, location: str) -> bool:
    """Create a typed Parquet table at ``location`` unless the catalog has it; True if created."""
    if table_exists(spark, name):
        return False
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}` ({columns}) USING parquet LOCATION '{location}'")
    return True


def insert_into(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Insert into a catalog table by column position, after aligning to its column order."""
    target_cols = df.sparkSession.table(name).columns
    df.select(*target_cols).write.insertInto(name, overwrite=overwrite)
