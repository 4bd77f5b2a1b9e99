"""SimHash fingerprints of whole texts, and all fingerprints within a Hamming radius.

Terms are pairs of neighbouring words. A term's hash votes on every bit of the
fingerprint, once per occurrence, so a term weighs as much as it is frequent;
the sign of the sum is the bit. Equal texts have equal fingerprints and the
share of equal bits grows with the share of common terms.

``near_links`` cuts fingerprints into one block more than the radius. Two
fingerprints within the radius agree in at least one block, so tables keyed by
one block each find every pair.

Odd input: a text without words has the fingerprint of zeros. Repeated ids are
kept, in the order of their texts. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.groups import meetings, pairs, whole_groups
from tablewright.llm.ranges import with_neighbours
from tablewright.llm.words import mix, shingles, text_slices, words
from tablewright.session import fresh_path

BITS = 256
RADIUS = 7

_U = np.uint64
#: For each byte, its eight bits as the eight bytes of one number: eight counters in one addition.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``BITS / 8`` bytes for each text."""
    found = words(texts)
    row, term = shingles(found.row, found.hash, 2, short=True)
    order = np.argsort(row, kind="stable")
    row, term = row[order], term[order]
    result = np.zeros((len(texts), BITS // 8), dtype=np.uint8)
    if not len(row):
        return result
    begins = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
    place = np.arange(len(row)) - np.repeat(begins, np.diff(np.r_[begins, len(row)]))
    cuts = np.flatnonzero(place % 255 == 0)  # a counter of one byte holds 255 votes
    heads = np.flatnonzero(place[cuts] == 0)
    votes = np.concatenate(
        [np.add.reduceat(_SPREAD[mix(term + _U(k + 1)).view(np.uint8).reshape(-1, 8)], cuts) for k in range(BITS // 64)], axis=1
    ).view(np.uint8)
    total = np.add.reduceat(votes.astype(np.int64), heads)
    result[row[begins]] = np.packbits(2 * total > np.diff(np.r_[begins, len(row)])[:, None], axis=1)
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits, row by row."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / BITS


def _hex(prints: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes().hex() for x in prints], type=pa.string())


def edited_text(text: str, following: str) -> str:
    """The text with its second half replaced by the beginning of the following text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_neighbours(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint each text, its edited form and the next text, in ascending order of id.

    The first text follows the last. Texts are dealt out once, by ranges of id."""
    rows = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    own_type = documents.schema[id_column].dataType
    schema = T.StructType(
        [
            T.StructField("doc_id", own_type),
            T.StructField("n_chars", T.LongType()),
            T.StructField("edited_sha256", T.StringType()),
            T.StructField("fingerprint", T.StringType()),
            T.StructField("edited_fingerprint", T.StringType()),
            T.StructField("near_edited", T.DoubleType()),
            T.StructField("near_next", T.DoubleType()),
        ]
    )
    return with_neighbours(rows, "doc_id", "text").mapInArrow(_compare, schema)


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        for part in text_slices(batch, "text"):
            prints, texts = fingerprints(part.column("text")), part.column("text").to_pylist()
            if held:
                yield _compared(*held, texts[0], prints[:1])
            held = part, texts, prints
    if held:  # the last rows only follow others
        yield _compared(*held, "", np.zeros((1, BITS // 8), dtype=np.uint8))


def _compared(part: pa.RecordBatch, texts: list[str], prints: np.ndarray, next_text: str, next_print: np.ndarray) -> pa.RecordBatch:
    edited = [edited_text(a, b) for a, b in zip(texts, [*texts[1:], next_text])]
    changed = fingerprints(pa.array(edited, type=pa.string()))
    result = pa.RecordBatch.from_arrays(
        [
            part.column("doc_id"),
            pa.array([len(x) for x in texts], type=pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], type=pa.string()),
            _hex(prints),
            _hex(changed),
            pa.array(likeness(prints, changed)),
            pa.array(likeness(prints, np.concatenate([prints[1:], next_print]))),
        ],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )
    return result.filter(pc.equal(part.column("role"), 0))


def near_links(prints: DataFrame, id_column: str = "doc_id", column: str = "fingerprint", radius: int = RADIUS) -> DataFrame:
    """Per distinct fingerprint: its class (the smallest id that has it) and how many other
    fingerprints lie within the radius. ``radius + 1`` must divide the digits of a fingerprint."""
    blocks = radius + 1
    width = BITS // 4 // blocks
    if width * blocks != BITS // 4:
        raise ValueError(f"{blocks} blocks do not divide {BITS // 4} digits")
    classes = prints.groupBy(F.col(column).alias("print")).agg(F.min(id_column).alias("class_id"))
    tables = classes.select("print", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    tables = tables.withColumn("digits", F.substring("print", F.col("block") * width + 1, F.lit(width)))
    dealt = meetings(tables, ["block", "digits"], "print").select("meeting", "block", "chunk", "alone", "print")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "meeting"):
            bits = np.frombuffer(bytes.fromhex("".join(group.column("print").to_pylist())), dtype=np.uint8).reshape(-1, blocks, width // 2)
            block, chunk, alone = (group.column(k).to_numpy() for k in ("block", "chunk", "alone"))
            links = np.zeros(len(bits), dtype=np.int64)
            for a, b in pairs(group.column("meeting").to_numpy()):
                differ = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=2)
                near = (differ.sum(axis=1) <= radius) & ((differ == 0).argmax(axis=1) == block[a]) & (alone[a] | (chunk[a] != chunk[b]))
                np.add.at(links, a[near], 1)
                np.add.at(links, b[near], 1)
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([group.column("print").combine_chunks().take(pa.array(found)), pa.array(links[found])], names=["print", "links"])

    links = dealt.mapInArrow(count, "print string, links long").groupBy("print").agg(F.sum("links").alias("links"))
    return classes.join(links, "print", "left").select(F.col("print").alias(column), "class_id", F.coalesce("links", F.lit(0)).alias("n_links"))


def with_links(prints: DataFrame, column: str = "fingerprint") -> DataFrame:
    """Add ``class_id`` and ``n_links`` of ``near_links`` to every row; the fingerprints are computed once."""
    path = fresh_path(prints.sparkSession, "fingerprints")
    prints.write.parquet(path)
    stored = prints.sparkSession.read.parquet(path)
    return stored.join(near_links(stored, column=column), column).select(*prints.columns, "class_id", "n_links")
