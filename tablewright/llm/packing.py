"""Pack texts into training batches with little padding.

Texts longer than ``max_tokens`` are cut into pieces, none is shortened. Dynamic
programming over the histogram of all piece lengths picks the bucket lengths
that need the least padding. Each piece is padded to the next bucket length,
and the pieces of a bucket fill batches of at most ``batch_tokens`` tokens.

A token is a run of non-blank characters with the blanks before it, so the
pieces of a text joined in order give the text again.

Odd input: texts without a token (NULL, empty or blank) are in no batch.
Repeated rows are packed as often as they occur. NULL ids are kept. Columns
other than id and text are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MAX_TOKENS = 2048
BATCH_TOKENS = 65_536
BUCKETS = 12
#: Bucket lengths are multiples of this.
STEP = 8
#: Padded tokens numbered in one task; the last batch of each such share may be partly filled.
SHARE_TOKENS = 4_000_000
TOKEN = r"\s*\S+(?:\s+\z)?"
PIECE = r"(?:\s*+\S++){{1,{}}}+(?:\s+\z)?"


def bucket_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` lengths, the largest one included, with the least padding in all."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram), dtype=np.float64)
    counts = np.array([histogram[int(x)] for x in lengths], dtype=np.float64)
    number, tokens = np.r_[0, np.cumsum(counts)], np.r_[0, np.cumsum(counts * lengths)]
    size = len(lengths)
    # padding[i, j]: lengths i up to j, all padded to length j
    padding = lengths[None] * (number[None, 1:] - number[:-1, None]) - (tokens[None, 1:] - tokens[:-1, None])
    padding[np.tril_indices(size, -1)] = np.inf
    best, cuts = padding[0], []
    for _ in range(min(buckets, size) - 1):
        options = np.r_[np.inf, best[:-1]][:, None] + padding
        cuts.append(np.where(options.min(axis=0) < best, options.argmin(axis=0), 0))
        best = np.minimum(best, options.min(axis=0))
    found, last = [], size - 1
    for cut in reversed(cuts):
        found.append(int(lengths[last]))
        if not cut[last]:
            return sorted(found)
        last = cut[last] - 1
    return sorted([*found, int(lengths[last])])


def pack(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_tokens: int = MAX_TOKENS,
    batch_tokens: int = BATCH_TOKENS,
    buckets: int = BUCKETS,
) -> DataFrame:
    """One row per piece: id, ``piece`` number, ``text``, ``n_tokens``, ``padded_tokens`` and ``batch_id``."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    n_all = F.regexp_count("text", F.lit(TOKEN))
    n_pieces = F.ceil(F.col("n_all") / max_tokens).cast("int")
    counted = rows.withColumn("n_all", n_all).where("n_all > 0")
    n_tokens = F.least(F.lit(max_tokens), F.col("n_all") - F.col("piece") * max_tokens)
    pieces = counted.select("n_all", F.explode(F.sequence(F.lit(0), n_pieces - 1)).alias("piece")).withColumn("n_tokens", n_tokens)
    rounded = (F.ceil(F.col("n_tokens") / STEP) * STEP).cast("int")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy(rounded.alias("length")).count().collect()}
    lengths = bucket_lengths(histogram, buckets)
    if not lengths:
        lengths, histogram = [STEP], {}

    padded, shares, low = F.lit(None).cast("int"), F.lit(1), 0
    for length in reversed(lengths):
        padded = F.when(F.col("n_tokens") <= length, length).otherwise(padded)
    for length in lengths:
        total = length * sum(n for x, n in histogram.items() if low < x <= length)
        shares, low = F.when(F.col("padded_tokens") == length, -(-total // SHARE_TOKENS) or 1).otherwise(shares), length

    # a text is cut once into all its pieces
    own = F.when(F.col("n_all") <= max_tokens, F.array("text")).otherwise(F.regexp_extract_all("text", F.lit(PIECE.format(max_tokens)), F.lit(0)))
    cut = counted.select("id", "n_all", F.posexplode(own).alias("piece", "text")).withColumn("n_tokens", n_tokens)
    placed = cut.withColumn("padded_tokens", padded).select(
        "id", "piece", "text", "n_tokens", "padded_tokens", F.pmod(F.xxhash64("id", "piece"), shares).alias("share")
    )
    place = F.row_number().over(Window.partitionBy("padded_tokens", "share").orderBy("id", "piece")) - 1
    per_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_tokens")), F.lit(1))
    return placed.withColumn("place", F.floor(place / per_batch)).select(
        F.col("id").alias(id_column), "piece", "text", "n_tokens", "padded_tokens", F.concat_ws("-", "padded_tokens", "share", "place").alias("batch_id")
    )
