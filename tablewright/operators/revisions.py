"""Totals kept up to date while corrections land, with every revision of a published figure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.versions import latest_version


def _earlier(rows: DataFrame, path: str, run: str) -> DataFrame:
    """The table at ``path`` with the columns of ``rows``; created if absent."""
    spark = rows.sparkSession
    spark.createDataFrame([], rows.schema).write.mode("ignore").partitionBy(run).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def add_runs(
    rows: DataFrame, run: str, keys: Sequence[str], version: str, groups: Sequence[str], amount: str, counted: Column, root: str
) -> DataFrame:
    """Add the newly landed rows of one or more runs and store the totals that they change under ``root``.

    Of each line (``keys``) only the row with the greatest ``version`` landed
    so far counts, and only if ``counted`` holds. A run moves totals by what
    its lines add and what they take back from the version they replace; so
    it reads the stored lines that it corrects, not all rows of earlier runs.
    Runs are added in order, each with all its rows. One that is added again
    replaces itself. Rows without a run have not landed and are left out.
    Returns the stored totals of all runs, of which ``revisions`` tells the changes.
    """
    lines, totals = f"{root}/lines", f"{root}/totals"
    slim = rows.filter(F.col(run).isNotNull()).select(
        run, F.struct(*keys).alias("line"), F.col(version).alias("version"),
        F.struct(F.struct(*groups).alias("group"), F.coalesce(counted, F.lit(False)).alias("counted"), F.col(amount).alias("amount")).alias("value"),
    )
    landed = latest_version(slim, [run, "line"], "version")
    first, last = slim.agg(F.min(run), F.max(run)).first()
    stored = _earlier(slim, lines, run).filter(F.col(run) < F.lit(first))
    replaced = latest_version(stored.join(slim.select("line").distinct(), "line", "left_semi").select(slim.columns), ["line"], "version")
    by_run = Window.partitionBy("line").orderBy(run)
    best = F.max("version").over(by_run.rowsBetween(Window.unboundedPreceding, -1))
    newer = F.coalesce(F.col("version") > best, F.col("version").isNotNull() | (F.row_number().over(by_run) == 1))
    current = landed.unionByName(replaced).withColumn("__newer", newer).filter("__newer").drop("__newer")
    write_run_partitions(current.filter(F.col(run) >= F.lit(first)), lines, run)

    now = _earlier(slim, lines, run).filter(F.col(run).between(F.lit(first), F.lit(last))).unionByName(replaced)
    moved = now.withColumn("__before", F.lag("value").over(by_run)).filter(F.col(run) >= F.lit(first))
    signed = moved.select(run, F.inline(F.array(F.struct(F.lit(1).alias("sign"), F.col("value")), F.struct(F.lit(-1).alias("sign"), F.col("__before").alias("value")))))
    change = F.when(F.col("sign") == 1, F.col("value.amount")).otherwise(-F.col("value.amount"))
    changes = signed.filter("value.counted").groupBy(run, F.col("value.group").alias("group")).agg(
        F.sum("sign").alias("lines"),
        F.coalesce(F.sum(change), F.lit(0)).cast("decimal(28,2)").alias("amount"),
        F.coalesce(F.sum(F.when(F.col("value.amount").isNotNull(), F.col("sign"))), F.lit(0)).alias("amounts"),
    )
    figures = ["lines", "amount", "amounts"]
    after = changes.select(run, "group", F.struct(*figures).alias("after"), F.struct(*figures).alias("before"))
    known = _earlier(after, totals, run).filter(F.col(run) < F.lit(first)).groupBy("group").agg(F.max_by("after", run).alias("after"), F.max(run).alias(run))
    steps = changes.unionByName(known.select(run, "group", "after.*"))
    so_far = Window.partitionBy("group").orderBy(run)
    summed = steps.select(
        run, "group",
        F.struct(*[F.sum(c).over(so_far).cast(changes.schema[c].dataType).alias(c) for c in figures]).alias("after"),
        F.struct(*[(F.sum(c).over(so_far) - F.col(c)).cast(changes.schema[c].dataType).alias(c) for c in figures]).alias("before"),
    )
    write_run_partitions(summed.filter(F.col(run) >= F.lit(first)), totals, run)
    return _earlier(after, totals, run)


def write_run_partitions(rows: DataFrame, path: str, run: str) -> None:
    """Write rows into the partitions of their runs, in place of what those held."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(run).parquet(path)


def revisions(totals: DataFrame, run: str) -> DataFrame:
    """One row per run and group whose number of lines or amount the run changed; without amounts the sum is NULL."""
    def amount(side: str) -> Column:
        return F.when(F.col(f"{side}.amounts") > 0, F.col(f"{side}.amount"))

    changed = (F.col("after.lines") != F.col("before.lines")) | ~amount("after").eqNullSafe(amount("before"))
    return totals.filter(changed).select(
        run, "group.*", F.col("after.lines").alias("lines"), amount("after").alias("amount"),
        F.col("before.lines").alias("previous_lines"), amount("before").alias("previous_amount"),
    )
