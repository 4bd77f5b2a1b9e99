"""From raw documents to training batches, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written as Parquet and read back as the next stage's documents. All stages but
the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import decontamination, language, near_duplicates, packing, personal_data
from tablewright.llm.jobs import table
from tablewright.session import fresh_path

#: Texts that a Python worker gets at once. Outside the heap, a task needs several times as much,
#: and executors keep most of it between stages.
BATCH_BYTES = 4 << 20


def small_batches(spark: SparkSession) -> None:
    """Bound the batches of texts by their bytes; Spark's own bound of 10,000 rows lets them grow with the texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    small_batches(spark)
    return language.identify(docs, language.train(docs, order=F.xxhash64("doc_id")), keep=True)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    small_batches(spark)
    return decontamination.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets; every document stays."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def training_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut and group the documents into batches with little padding."""
    return packing.pack(docs)


STAGES = [
    ("known_language", known_language),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmarks", without_benchmarks),
    ("without_personal_data", without_personal_data),
    ("training_batches", training_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
