"""Toxicity of whole texts: gradient-boosted trees over dense features, calibrated.

A lexicon is learned from half of the labelled texts: words, and beginnings of
words, that occur in toxic texts far more often than chance allows. The other
half trains the trees on what the lexicon finds and on how a text is written.
Isotonic regression calibrates their output, so a score is the share of toxic
texts among those that score alike. It learns from each quarter of that half as
seen by trees trained on the other three, never from rows its trees have seen.

Odd input: NULL and empty texts have features of 0 and are scored like any
other. Labelled ids without a document and NULL labels are ignored. Without
labels of both kinds in two quarters at least, every text scores the share of
toxic labels (0 without labels). Repeated rows score alike; columns other than id and text are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.words import Words, bare_hashes, mix, prefix_hashes, text_slices, words

#: Labelled texts used, at most (those with the smallest hashes).
LABELLED_ROWS = 20_000
LEXICON_TERMS = 5_000
#: How much likelier a term's toxic share must be than chance, in nats.
EVIDENCE = 14.0
PREFIXES = (4, 5)
NEAR = 5
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tuyo usted ustedes vosotros"
FEATURES = ("density", "hits", "second_person", "near_second_person", "capitals", "marks", "exclamations", "obfuscated", "repeated", "word_length")

_U = np.uint64
_PERSON = np.sort(words(pa.array([SECOND_PERSON])).hash)
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _terms(found: Words) -> list[np.ndarray]:
    """Hashes of each word without marks around it, and of its beginnings."""
    return [mix(bare_hashes(found)), *[prefix_hashes(found, n) for n in PREFIXES]]


def _within(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return sorted_values[at] == values


def features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text; shares are per word or per letter, so length does not matter."""
    found, count = words(texts), len(texts)
    per_word = lambda flags: np.bincount(found.row, weights=flags, minlength=count)
    screen = np.zeros(1 << 20, dtype=bool)
    screen[lexicon >> _U(44)] = True
    hit = np.zeros(len(found.row), dtype=bool)
    for term in _terms(found):
        maybe = np.flatnonzero(screen[term >> _U(44)])
        hit[maybe[_within(lexicon, term[maybe])]] = True
    person = _within(_PERSON, found.hash)
    near = np.zeros(len(hit), dtype=bool)
    for k in range(1, NEAR + 1):
        same = found.row[k:] == found.row[:-k]
        near[k:] |= hit[k:] & person[:-k] & same
        near[: len(near) - k] |= hit[: len(near) - k] & person[k:] & same

    data, offsets = found.data, found.offsets
    letter = _LETTER[data]
    inner = np.zeros(len(data), dtype=bool)  # a digit or mark between letters, as in "st*pid"
    inner[1:-1] = letter[:-2] & letter[2:] & ~letter[1:-1] & (data[1:-1] > 32) & (data[1:-1] != 39) & (data[1:-1] != 45)
    repeated = np.zeros(len(data), dtype=bool)
    repeated[2:] = letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2])

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(flags, dtype=np.int64)]
        return total[offsets[1:]] - total[offsets[:-1]]

    n_words, n_letters = np.maximum(per_word(None), 1), np.maximum(per_text(letter), 1)
    hits = per_word(hit)
    return np.stack(
        [
            hits / n_words,
            np.minimum(hits, 50),
            per_word(person) / n_words,
            per_word(near) / n_words,
            per_text((data >= 65) & (data < 91)) / n_letters,
            per_text(~letter & (data > 32)) / n_letters,
            per_text((data == 33) | (data == 63)) / n_words,
            per_text(inner) / n_words,
            per_text(repeated) / n_words,
            n_letters / n_words,
        ],
        axis=1,
    )


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of the terms typical of toxic texts; ``labelled`` has ``text`` and ``toxic``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found, toxic = words(part.column("text")), part.column("toxic").to_numpy().astype(np.int64)
                rows, terms = np.tile(found.row, 1 + len(PREFIXES)), np.concatenate(_terms(found))
                order = np.lexsort((rows, terms))
                rows, terms = rows[order], terms[order]
                new = np.r_[True, (np.diff(rows) != 0) | (terms[1:] != terms[:-1])][: len(rows)]  # a text counts once
                rows, terms = rows[new], terms[new]
                term, group = np.unique(terms, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(term.view(np.int64)), pa.array(np.bincount(group, minlength=len(term))), pa.array(np.bincount(group, toxic[rows], len(term)).astype(np.int64))],
                    names=["term", "texts", "toxic"],
                )

    all_texts, all_toxic = labelled.agg(F.count("*"), F.sum("toxic")).first()
    if not all_toxic or all_toxic == all_texts:
        return np.zeros(0, dtype=np.uint64)
    chance = all_toxic / all_texts
    terms = labelled.select("text", F.col("toxic").cast("long")).mapInArrow(count, "term long, texts long, toxic long")
    terms = terms.where("term != 0").groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    share = F.col("toxic") / F.col("texts")
    evidence = F.col("toxic") * F.log(share / chance) + (F.col("texts") - F.col("toxic")) * F.log((1 - share + 1e-9) / (1 - chance))
    best = terms.where((share > 3 * chance) & (evidence > EVIDENCE)).orderBy(evidence.desc(), "term").limit(LEXICON_TERMS)
    return np.sort(np.array([r["term"] for r in best.collect()], dtype=np.int64).view(np.uint64))


def _featured(rows: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """``text`` replaced by the vector ``features``."""
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)
    others = [f for f in rows.schema.fields if f.name != "text"]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                values = pa.array(list(features(part.column("text"), shared.value)), type=pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in others], values], names=[*[f.name for f in others], "values"])

    measured = rows.mapInArrow(measure, T.StructType([*others, T.StructField("values", T.ArrayType(T.DoubleType()))]))
    return measured.withColumn("features", array_to_vector("values")).drop("values")


def score(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    labelled_rows: int = LABELLED_ROWS,
) -> DataFrame:
    """Each document's id and its ``score`` from 0 to 1; learn from the ids in ``labels`` only."""
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    marks = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("toxic")).dropna()
    marks = marks.orderBy(F.xxhash64("id"), "id").limit(labelled_rows)  # so few rows that every task may hold them
    labelled = texts.join(F.broadcast(marks), "id")
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(8))
    lexicon = learn_lexicon(labelled.where(part < 4))
    # few rows, read by hundreds of short jobs: in few partitions, however many the documents have
    rows = _featured(labelled.where(part >= 4).select("id", "toxic", "text"), lexicon).repartition(4).cache()
    known = [r["toxic"] for r in rows.select(part.alias("part"), "toxic").distinct().collect()]
    if min(known.count(0.0), known.count(1.0)) < 2:
        rows.unpersist()
        overall = marks.agg(F.avg("toxic")).first()[0] or 0.0
        return texts.select(F.col("id").alias(id_column), F.lit(float(overall)).alias("score"))
    learner = GBTClassifier(labelCol="toxic", maxDepth=3, maxIter=20, stepSize=0.2, minInstancesPerNode=5, seed=5)
    raised = lambda trees, df: trees.transform(df).withColumn("raised", vector_to_array("probability")[1])
    unseen = [raised(learner.fit(rows.where(part != k)), rows.where(part == k)).select("raised", "toxic") for k in range(4, 8)]
    scale = IsotonicRegression(featuresCol="raised", labelCol="toxic", predictionCol="score").fit(functools.reduce(DataFrame.union, unseen))
    trees = learner.fit(rows)
    rows.unpersist()
    scored = scale.transform(raised(trees, _featured(texts, lexicon)).select("id", "raised"))
    return scored.select(F.col("id").alias(id_column), F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))
