"""Writing tables: overwrite and append, predicate replacement, schema
widening, run-tagged snapshots, compaction, clustering and report text.

Jobs never write over a location their own plan reads: a replacement is
written to a new location, which then becomes the table.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.windows import ordered_index, with_even_ranges

WRITE_MODES = ("overwrite", "append", "errorifexists", "ignore")


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    rebalance: bool = False,
) -> None:
    """Write to a path; ``rebalance`` spreads one big partition value over many tasks."""
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    out = df.hint("rebalance", *partition_by) if rebalance and partition_by else df
    w = out.write.format(fmt).mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def replace_where(
    target: DataFrame, new_rows: DataFrame, predicate: Column, out_path: str
) -> None:
    """Write target rows not matching ``predicate`` (NULL counts as not matching)
    plus ``new_rows`` to a new location, in one write."""
    kept = target.filter(~F.coalesce(predicate, F.lit(False)))
    kept.unionByName(new_rows.select(*target.columns)).write.mode("errorifexists").parquet(out_path)


def widen_schema(stored: T.StructType, incoming: T.StructType) -> T.StructType:
    """The stored schema plus incoming columns it lacks; conflicting types raise."""
    fields = {f.name.lower(): f for f in stored.fields}
    extra = []
    for f in incoming.fields:
        have = fields.get(f.name.lower())
        if have is None:
            extra.append(T.StructField(f.name, f.dataType, True))
        elif have.dataType != f.dataType:
            raise TypeError(
                f"column {f.name}: stored type {have.dataType.simpleString()} "
                f"conflicts with {f.dataType.simpleString()}"
            )
    return T.StructType(list(stored.fields) + extra)


def append_evolving(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Append a batch that may carry new columns to a Parquet table at ``path``.

    Type conflicts with any column the table ever gained are refused before
    anything is written. The batch is appended with the widened column order,
    and older files show the new columns as NULL.
    """
    widened = widen_schema(read_evolving(spark, path).schema, batch.schema)
    align_columns(batch, widened).write.mode("append").parquet(path)
    return read_evolving(spark, path, widened)


def align_columns(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """The batch in the schema's column order; columns it lacks are NULL."""
    by_lower = {c.lower(): c for c in batch.columns}
    return batch.select(
        *[
            (F.col(f"`{by_lower[f.name.lower()]}`") if f.name.lower() in by_lower else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema.fields
        ]
    )


def read_evolving(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The table with every column that any of its files has.

    With a known ``schema`` no file footers are read to find the columns.
    """
    if schema is None:
        return spark.read.option("mergeSchema", "true").parquet(path)
    return spark.read.schema(schema).parquet(path).select(*[F.col(f"`{f.name}`") for f in schema.fields])


def write_run_snapshot(
    df: DataFrame,
    path: str,
    run_id: str,
    columns: Sequence[str],
    partition_by: Sequence[str] = ("run_id",),
) -> None:
    """Store rows tagged with a run id, replacing only that run's partitions.

    Dynamic partition overwrite makes a rerun replace its own run instead of
    adding a second copy.
    """
    tagged = df.select(*columns, F.lit(run_id).alias("run_id"))
    (
        tagged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """The data files under a folder and their sizes, from the file listing."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return {r["path"]: r["length"] for r in listing.select("path", "length").collect() if r["path"].rsplit("/", 1)[1][0] not in "._"}


def compact_files(
    spark: SparkSession,
    source_path: str,
    out_path: str,
    target_file_bytes: int = 128 * 1024 * 1024,
) -> list[str]:
    """Merge a table's small files into files of about the target size at a new location.

    Files of at least half the target size are large enough and stay as they
    are. Spark packs the others into scan partitions of the target size, whole
    files each, and every partition is written as one file without a shuffle.
    Folders are listed by a few tasks for each core, however many folders there are.
    Returns the files and folders that hold the table from now on; read them
    with ``basePath`` set to ``source_path`` if large files lie in partition folders.
    """
    packing = spark.newSession()
    for key, value in {"maxPartitionBytes": target_file_bytes, "openCostInBytes": 0, "minPartitionNum": 1}.items():
        packing.conf.set(f"spark.sql.files.{key}", str(value))
    packing.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))
    sizes = data_files(packing, source_path)
    large = [path for path, size in sizes.items() if 2 * size >= target_file_bytes]
    small = [path for path in sizes if path not in set(large)]
    if not small and sizes:
        return large
    rows = packing.read.option("basePath", source_path).parquet(*(small if large else [source_path]))
    rows.write.mode("errorifexists").parquet(out_path)
    return [out_path, *large]


def cluster_by_curve(df: DataFrame, out_path: str, columns: Sequence[Column], files: int, levels: int = 5) -> None:
    """Rewrite so that a filter on any one of the columns opens few files.

    Each column is cut into ``2 ** levels`` ranges of about equal row counts.
    The bits of a row's range numbers, taken in turn, are its place on a
    Z-order curve, and each file holds a stretch of that curve.
    """
    staged, names = df, [f"__z{i}" for i in range(len(columns))]
    numbers = [c.cast("double") for c in columns]
    for name, number in zip(names, numbers):
        staged = with_even_ranges(staged, number, name, ranges=2**levels)
    bits = [
        F.shiftleft(F.shiftright(name, level).bitwiseAND(1).cast("long"), level * len(names) + len(names) - 1 - i)
        for i, name in enumerate(names)
        for level in range(levels)
    ]
    order = [functools.reduce(Column.bitwiseOR, bits).alias("__place"), *[n.alias(f"__v{i}") for i, n in enumerate(numbers)]]
    keys = ["__place", *[f"__v{i}" for i in range(len(numbers))]]  # values part places that hold many rows
    staged.select(*df.columns, *order).repartitionByRange(files, *keys).sortWithinPartitions(*keys).drop(*keys).write.mode("errorifexists").parquet(out_path)


def cluster_rewrite(
    df: DataFrame,
    out_path: str,
    cluster_by: Sequence[Column],
    partitions: int | None = None,
) -> None:
    """Rewrite so rows with close clustering values share files.

    ``repartitionByRange`` samples the keys to cut the data into ranges of
    similar size, and sorting within each range orders the files' row
    groups, so Parquet min/max statistics let readers skip most files for a
    filter on the leading columns.
    """
    keys = [c.alias(f"__ck{i}") for i, c in enumerate(cluster_by)]
    names = [f"__ck{i}" for i in range(len(cluster_by))]
    staged = df.select("*", *keys)
    ranged = (
        staged.repartitionByRange(partitions, *names)
        if partitions
        else staged.repartitionByRange(*names)
    )
    ranged.sortWithinPartitions(*names).drop(*names).write.mode("errorifexists").parquet(out_path)


def csv_report_lines(df: DataFrame, order_by: Sequence[Column], na: str = "NA") -> DataFrame:
    """Report text: a header line, then one line per row in ``order_by`` order.

    Values join with ',', timestamps as 'yyyy-MM-dd HH:mm:ss' (UTC), NULL as
    ``na``, commas inside values become spaces, nothing is quoted. Line
    numbers come from a global sort, so ``row_number`` sees ordered input.
    """
    from tablewright.functions.columns import format_utc

    def text(f: T.StructField) -> Column:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = format_utc(c, "yyyy-MM-dd HH:mm:ss")
        else:
            c = c.cast("string")
        return F.coalesce(F.replace(c, F.lit(","), F.lit(" ")), F.lit(na))

    body = df.select(
        *order_by_aliases(order_by),
        F.concat_ws(",", *[text(f) for f in df.schema.fields]).alias("line"),
    )
    names = [F.col(f"__o{i}") for i in range(len(order_by))]
    numbered = ordered_index(body, names, "line_no", start=2).select("line_no", "line")
    header = df.sparkSession.range(1).select(
        F.lit(1).alias("line_no"), F.lit(",".join(df.columns)).alias("line")
    )
    return header.unionByName(numbered)


def order_by_aliases(order_by: Sequence[Column]) -> list[Column]:
    return [c.alias(f"__o{i}") for i, c in enumerate(order_by)]


def write_report(lines: DataFrame, path: str) -> None:
    """Write report lines as text in line order.

    The global sort range-partitions the lines, so part files sorted by name
    hold consecutive line ranges; no single task has to hold the report.
    """
    lines.orderBy("line_no").select("line").write.mode("errorifexists").text(path)
