"""Ready-made corpus jobs over the tables ``documents``, ``pages``, ``benchmark`` and ``labels``.

Each takes ``(spark, tables_dir)`` and returns a DataFrame over all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import decontamination, extraction, language, language_model, lexical_search, near_duplicates, packing, personal_data, simhash, toxicity, url_rules, warc
from tablewright.session import fresh_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(id_column: str = "doc_id", parts: int = 5, part: int = 0) -> Column:
    """A repeatable part of the ids, a fifth unless told otherwise, never learned from."""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(parts)) == part


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents: where, how long, and how many words are equal."""
    return decontamination.find_overlaps(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    labels = table(spark, tables_dir, "labels").where(~held_out())
    scored = toxicity.score(table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how many others lie near."""
    prints = simhash.compare_neighbours(table(spark, tables_dir, "documents"))
    return simhash.with_links(prints)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    documents = table(spark, tables_dir, "documents")
    model = language.train(documents.where(~held_out()), order=F.xxhash64("doc_id"))
    judged = language.identify(documents.select("doc_id", "text"), model)
    return judged.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates (four-word shingles) and whether it is the one kept."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=4)


def document_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces in length buckets and token-budget batches."""
    return packing.pack(table(spark, tables_dir, "documents"))


#: (host, path, verdict) of the rules that crawled pages are judged by.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rule each page's URL falls under, and whether the page may be used."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge(table(spark, tables_dir, "pages"), rules)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract_pages(table(spark, tables_dir, "pages"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: exact forms by kind, and all spans found."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents"))
    # the function of F.filter takes the item only: a second parameter would be the item's place in the array
    count = lambda kind: F.size(F.filter("exact", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)],
        F.sha2(personal_data.written(F.col("exact")), 256).alias("base_sha256"),
        personal_data.written(F.array_sort(F.concat("exact", "added"))).alias("spans"),
        F.size("added").alias("n_added"),
    )


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives with a gzip member per record, then read them back."""
    whole, split = fresh_path(spark, "archives"), fresh_path(spark, "archives-by-record")
    warc.write_archives(table(spark, tables_dir, "pages"), whole)
    warc.split_members(spark, whole, split)
    return warc.read_records(spark, split)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted words."""
    index = lexical_search.build_index(table(spark, tables_dir, "documents"))
    return lexical_search.search(index, table(spark, tables_dir, "benchmark"))


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of them."""
    documents = table(spark, tables_dir, "documents")
    held = held_out(parts=7, part=2)
    model, vocabulary = language_model.train(documents.where(~held))
    scored = language_model.score(documents, model, vocabulary)
    return scored.withColumns({"held_out": held, "train_tokens": F.lit(model.tokens).cast("long")})
