"""File sources: headed CSV exports read with a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
# Stands for a quoted empty field while parsing: Spark would otherwise read
# both an empty quoted field and an unquoted empty field as NULL.
EMPTY_MARK = "\u0000empty\u0000"

# Options for RFC 4180 style CSV: quotes are escaped by doubling, NULL is an
# unquoted empty field, empty text a quoted empty field, blanks are kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, **options: str
) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of a headed CSV export read with a declared schema.

    Nothing is inferred. A line with the wrong number of fields, or with a
    value that does not fit its type, becomes a row of NULLs in ``rows`` and
    is kept with its raw text in ``rejects``, so no line is silently dropped.
    Fields may hold line breaks, for which each file is read by one task; pass
    ``multiLine="false"`` for large files without them, which Spark can split.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    raw = (
        spark.read.options(**{**CSV_OPTIONS, "emptyValue": EMPTY_MARK, **options})
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("columnPruning", "false")  # else fields are counted only among the columns in use
        .schema(with_corrupt)
        .csv(path)
    )

    def value(f: T.StructField) -> Column:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == EMPTY_MARK, F.lit("")).otherwise(c)
        return F.when(F.col(CORRUPT).isNull(), c).alias(f.name)

    rows = raw.select(*[value(f) for f in schema.fields])
    # Spark refuses to read the raw text alone, so the first field is read along with it.
    first = F.col(f"`{schema.fields[0].name}`").cast("string")
    rejects = raw.filter(F.col(CORRUPT).isNotNull()).select(F.coalesce(F.col(CORRUPT), first).alias("raw_line"))
    return rows, rejects


def write_csv(df: DataFrame, path: str, single_file: bool = False, **options: str) -> None:
    """Write a headed CSV export with the same conventions ``read_csv`` expects.

    ``single_file`` funnels the export through one task; use it only for
    exports known to be small.
    """
    out = df.coalesce(1) if single_file else df
    out.write.options(**{**CSV_OPTIONS, "emptyValue": '""', **options}).option("quoteAll", "false").mode(
        "errorifexists"
    ).csv(path)
