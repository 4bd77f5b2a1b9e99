"""Language of whole texts by error-correcting output codes.

Every language has a codeword of bits. For each bit a linear classifier over
hashed byte n-grams predicts whether it is set. Decoding weighs every bit by
its loss and takes the language with the nearest codeword. A text whose two
nearest codewords lie close together is flagged as ambiguous.

Odd input: a text that is NULL, empty or without any letter gets ``und`` with
score 0. Training skips such texts and rows without a language; with no
training row at all, every text is ``und``. Repeated rows are judged alike.
Other columns pass unchanged; columns named like the new ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.words import text_slices, utf8

GRAMS = 4096
#: Training texts taken per language, at most about so many (the ones with the smallest hashes).
TEXTS_PER_LANGUAGE = 1000
#: Below this share of belief a text is flagged as ambiguous; below the next one its language is unknown.
AMBIGUOUS = 0.6
CERTAIN = 0.5
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # n-grams x bits
    bias: np.ndarray


def gram_shares(texts: pa.Array) -> np.ndarray:
    """Per text, the square roots of the shares of hashed groups of one to three bytes (A-Z lower-cased)."""
    data, offsets = utf8(texts)
    low = np.where((data >= 65) & (data < 91), data + 32, data).astype(np.uint32)
    low = np.where((low >= 48) & (low < 58), 48, low).astype(np.uint32)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets)) * GRAMS
    counts = np.zeros(len(texts) * GRAMS, dtype=np.int64)
    grams = np.zeros(len(low), dtype=np.uint32)
    for n in (1, 2, 3):
        count = max(len(low) - n + 1, 0)
        grams = grams[:count] * np.uint32(257) + low[n - 1 :]
        inside = slice(None) if n == 1 else row[:count] == row[n - 1 :]
        place = (grams * np.uint32(2654435761 + 2 * n)) >> np.uint32(20)
        counts += np.bincount((row[:count] + place)[inside], minlength=len(counts))
    counts = counts.reshape(len(texts), GRAMS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1), 1)[:, None]).astype(np.float32)


def codewords(count: int) -> np.ndarray:
    """Codewords of -1 and 1 for ``count`` languages: all splits for up to six, else the best of random codes."""
    if count <= 6:
        splits = range(1, max(2 ** (count - 1), 2))
        return np.array([[1 if (s >> k) & 1 else -1 for s in splits] for k in range(count)])
    random, bits, best = np.random.default_rng(3), int(np.ceil(10 * np.log2(count))), (-1, None)
    for _ in range(200):
        codes = random.choice([-1, 1], (count, bits))
        apart = (codes[:, None] != codes[None]).sum(axis=2)[~np.eye(count, dtype=bool)].min()
        if apart > best[0]:
            best = apart, codes
    return best[1]


def train(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    order: Column | None = None,
) -> Model | None:
    """Fit the bit classifiers on at most about ``texts_per_language`` whole texts of each language.

    ``order`` picks the texts: a hash column spread evenly over all longs.
    Their n-grams are counted by the tasks; the driver gets one vector each.
    """
    order = F.xxhash64(text_column) if order is None else order
    known = documents.where(F.col(language_column).isNotNull() & F.col(text_column).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in known.groupBy(language_column).count().collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col(language_column) == language, F.lit(min(1.0, texts_per_language / count))).otherwise(share)
    picked = known.where(F.pmod(order, F.lit(1 << 20)) < share * (1 << 20)).select(F.col(text_column).alias("text"), F.col(language_column).alias("lang"))

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", rows=512):
                shares = gram_shares(part.column("text")).astype(np.float16)
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([x.tobytes() for x in shares], type=pa.binary())], names=["lang", "shares"])

    rows = picked.mapInArrow(vectors, "lang string, shares binary").toArrow()
    languages = sorted(counts)
    own = np.searchsorted(languages, rows.column("lang").to_numpy())
    shares = np.frombuffer(b"".join(rows.column("shares").to_pylist()), dtype=np.float16).reshape(-1, GRAMS).astype(np.float32)
    codes = codewords(len(languages))
    return Model(languages, codes, *_fit(shares, codes[own].astype(np.float32), 1 / np.bincount(own, minlength=len(languages))[own]))


def _fit(shares: np.ndarray, signs: np.ndarray, weight: np.ndarray, rounds: int = 100, pull: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions, one for each column of ``signs``, by accelerated gradient steps."""
    weight = (weight / weight.sum())[:, None].astype(np.float32)
    weights = ahead = np.zeros((shares.shape[1], signs.shape[1]), dtype=np.float32)
    bias = np.zeros(signs.shape[1], dtype=np.float32)
    for k in range(rounds):
        slope = (-signs * weight / (1 + np.exp(np.clip(signs * (shares @ ahead + bias), -30, 30)))).astype(np.float32)
        step = ahead - 4 * (shares.T @ slope + pull * ahead)
        weights, ahead = step, step + k / (k + 3) * (step - weights)
        bias = bias - slope.sum(axis=0)
    return weights.astype(np.float32), bias.astype(np.float32)


def decode(model: Model, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The language with the smallest summed loss over its bits, and its share of belief against all others."""
    margins = shares @ model.weights + model.bias
    losses = np.stack([np.logaddexp(0, -margins * code).sum(axis=1) for code in model.codes], axis=1)
    belief = np.exp(losses.min(axis=1)[:, None] - losses)
    return losses.argmin(axis=1), 1 / belief.sum(axis=1)


def identify(documents: DataFrame, model: Model | None, text_column: str = "text", keep: bool = False) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to the documents.

    With ``keep``, return the documents unchanged instead, without those whose language can't be
    told: no letter, or no language likelier than all others together.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())]
    plain = documents if keep else documents.drop(*[f.name for f in added])

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_column, rows=512):
                texts = part.column(text_column)
                known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False) & (shared.value is not None)
                language, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
                if known.any():
                    best, belief = decode(shared.value, gram_shares(texts))
                    language[known], score[known] = np.array(shared.value.languages, dtype=object)[best[known]], belief[known]
                if keep:
                    yield part.filter(pa.array(score >= CERTAIN))
                    continue
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(language, type=pa.string()), pa.array(score, type=pa.float64()), pa.array(score < AMBIGUOUS)],
                    names=[*part.schema.names, *[f.name for f in added]],
                )

    return plain.mapInArrow(judge, documents.schema if keep else T.StructType([*plain.schema.fields, *added]))
